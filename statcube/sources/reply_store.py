"""A persistent cache of LLM responses, keyed by a hash of the full request."""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, sha2

from statcube.operators.joins import prefilter_by_keys, hint_shuffle_join
from statcube.operators.skew import salted_join
from statcube.sources import storage
from statcube.sources.journal import RetryPolicy, AttemptJournal
from statcube.sources.keyed_table import AppendOnlyTable
from statcube.sources.releases import list_release_versions

# Takes the instruction, one payload and the response's JSON Schema, and returns the response text.
Client = Callable[[str, str, dict], str]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["prompt_key", "body", "error"], pa.string())
)


@dataclass(frozen=True)
class ResponseCache:
    """A read-through cache of model responses, stored in ``folder``.

    Cache misses are sent to a client from ``connect()``, at most ``connections`` at a time. Use a
    distinct ``model_name`` for each model or configuration so that they do not share entries.
    """

    folder: str
    connect: Callable[[], Client]
    connections: int = 8
    model_name: str = ""
    backoff: RetryPolicy = RetryPolicy(attempts=1)

    def answer(
        self, requests_df: DataFrame, key: str, instruction: str, schema: dict
    ) -> DataFrame:
        """Return the ``key`` column and a ``body`` or an ``error`` for each request.

        ``requests_df`` must be materialized and contain the ``key`` and ``payload`` columns.
        Identical payloads are deduplicated into one call. Failures are not cached, so the next run
        retries them. Responses received by an interrupted run are reused by the next one.
        """
        spark = requests_df.sparkSession
        config = json.dumps(
            [self.model_name, instruction, schema], sort_keys=True
        ).encode()
        prompt_key = sha2(
            concat(lit(hashlib.sha256(config).hexdigest()), "payload"), 256
        )
        prompts_df = requests_df.select(key, "payload", prompt_key.alias("prompt_key"))

        table = AppendOnlyTable(
            spark, f"{self.folder}/replies", "prompt_key string, body string"
        )
        cached_df = prefilter_by_keys(table.read(), prompts_df, ["prompt_key"])
        distinct_df = prompts_df.drop(key).dropDuplicates(["prompt_key"])
        misses_df = distinct_df.join(hint_shuffle_join(cached_df), "prompt_key", "anti")
        last_version = max(list_release_versions(spark, table.path), default=-1)
        journal_path = storage.qualify_path(
            spark, f"{self.folder}/journal/version={last_version + 1}"
        )
        fetch_fn = partial(
            self._ask_all,
            AttemptJournal(journal_path, self.backoff),
            instruction,
            schema,
        )
        pending_df = misses_df.repartition(self.connections, "prompt_key")
        fetched_df = storage.checkpoint(
            pending_df.mapInArrow(fetch_fn, f"{table.schema}, error string")
        )
        table.append(fetched_df.filter("body IS NOT NULL").drop("error"))

        responses_df = fetched_df.unionByName(cached_df, allowMissingColumns=True)
        return salted_join(
            prompts_df.drop("payload"), responses_df, ["prompt_key"], key
        ).drop("prompt_key")

    def _ask_all(
        self,
        journal: AttemptJournal,
        instruction: str,
        schema: dict,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_client = cache(self.connect)

        def call_model(payload: str) -> dict:
            """Call the model, capturing any exception because the client is user-supplied code."""
            client = get_client()
            try:
                return {"body": client(instruction, payload, schema)}
            except Exception as error:
                return {"error": f"{type(error).__name__}: {error}"}

        for batch in batches:
            responses = []
            for prompt in batch.to_pylist():
                attempt_fn = partial(call_model, prompt["payload"])
                *_, last_response = journal.attempts(
                    prompt["prompt_key"], attempt_fn, lambda r: "body" in r
                )
                responses.append(prompt | last_response)
            yield pa.RecordBatch.from_pylist(responses, _RESPONSE_ARROW_SCHEMA)

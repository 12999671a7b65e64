"""Helpers that build small input tables from dictionaries. All test data here is synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statcube.operators.cube import to_readings
from statcube.sources.tables import SCHEMAS
from statcube.spec import HOUSEHOLD_SIZE

COUNT = HOUSEHOLD_SIZE.count_measure
SHARE = HOUSEHOLD_SIZE.share_measure
BANDS = HOUSEHOLD_SIZE.bands
FOCUS = HOUSEHOLD_SIZE.focus
PEER = HOUSEHOLD_SIZE.peer

_DEFAULTS = {
    "table_id": 1,
    "site_id": 1,
    "territory": "n1/1",
    "level_code": 1,
    "http_status": 200,
    "endpoint": "primary",
    "sliced": False,
    "chunk_no": 0,
    "url": "https://dados.example/catalogo",
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of 2026."""
    return datetime(2026, 1, 1) + timedelta(minutes=minutes)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow. Missing IDs and timestamps are generated in row order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    first_field = schema.field(0)
    second_field = schema.field(1)
    records = []
    for row_no, row in enumerate(rows, start=1):
        generated = (
            {first_field.name: row_no} if pa.types.is_integer(first_field.type) else {}
        )
        if pa.types.is_timestamp(second_field.type):
            generated[second_field.name] = at(row_no)
        records.append(_DEFAULTS | generated | row)
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_cell(
    year, category, value, measure=COUNT, place="n1/1", table_id=1, **overrides
) -> dict:
    """Build one cube row."""
    level, code = place[1:].split("/")
    year, value = (None if x is None else str(x) for x in (year, value))
    dimensions = {"d2c": year, "d2n": year, "d3c": measure, "d3n": measure}
    dimensions |= {"d4c": category, "d4n": category}
    return (
        {"tabela_id": table_id, "nc": level, "d1c": code, "v": value}
        | dimensions
        | overrides
    )


def make_year_cells(year: int, amounts: list, **kwargs) -> list[dict]:
    """Build the cube rows for the six bands, plus the total if a seventh amount is given."""
    return [
        make_cell(year, c, a, **kwargs)
        for c, a in zip([*BANDS, "Total"], amounts, strict=False)
    ]


def make_readings(spark: SparkSession, cells: list[dict]) -> DataFrame:
    return to_readings(table(spark, "cube_cells", cells))


def tree(parents: dict[str, str | None]) -> list[dict]:
    return [
        {"territory": name, "level_code": int(name[1]), "parent_territory": parent}
        for name, parent in parents.items()
    ]


def descriptor(periods=(2024, 2025), categories=(2,), num_variables=1) -> str:
    """Build a primary descriptor as JSON; ``categories`` gives the size of each classification."""
    return json.dumps(
        {
            "Nome": "Descrita",
            "Assunto": "Moradia",
            "Pesquisa": "Anual",
            "Variaveis": [{"Id": i} for i in range(num_variables)],
            "Classificacoes": [
                {"Id": 60 + i, "Categorias": [{"Id": c} for c in range(size)]}
                for i, size in enumerate(categories)
            ],
            "Periodos": [{"Codigo": str(period)} for period in periods],
        }
    )


def values(cells: list[dict]) -> str:
    """Build the JSON body of a value reply containing the given cube rows."""
    records = [
        {k.upper(): v for k, v in row.items() if k != "tabela_id"} for row in cells
    ]
    return json.dumps([{"V": "Valor"}, *records])


def make_catalog_page(*table_ids: int) -> dict:
    return {
        "html": "".join(f'<a href="/tabela/{i}">Tabela nº {i}</a>' for i in table_ids)
    }

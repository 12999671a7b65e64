"""Plain Python reference implementation of the blog logic, used to verify the Spark jobs."""

import re
from datetime import date

import yaml


def get_latest_files(files: list[dict]) -> dict[tuple, str]:
    ordered = sorted(files, key=lambda file: (file["modified_at"], file["file_id"]))
    texts = {
        (file["site_id"], file["file_path"]): file["file_text"] for file in ordered
    }
    return {
        key: text.replace("\r\n", "\n")
        for key, text in texts.items()
        if text is not None
    }


def parse_mapping(yaml_text: str) -> dict | None:
    try:
        value = yaml.load(yaml_text, yaml.BaseLoader)
    except yaml.YAMLError:
        return None
    return value if isinstance(value, dict) else None


def parse_scalar(value) -> str | None:
    return value or None if isinstance(value, str) else None


def parse_tags(value) -> list[str]:
    tags = [
        tag
        for tag in (value if isinstance(value, list) else [value])
        if parse_scalar(tag)
    ]
    return sorted(set(tags), key=tags.index)


def day(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def parse_documents(files: list[dict]) -> list[dict]:
    texts, docs = get_latest_files(files), []
    for (site_id, path), text in texts.items():
        if not path.endswith(".qmd") or ("/" in path and not path.startswith("posts/")):
            continue
        lines, front_matter, body = text.split("\n"), {}, text
        if lines[0] == "---" and "---" in lines[1:]:
            end = lines.index("---", 1)
            if (
                parsed := parse_mapping("".join(f"{line}\n" for line in lines[1:end]))
            ) is not None:
                front_matter, body = parsed, "\n".join(lines[end + 1 :])
        author_candidates = [(parse_scalar(front_matter.get("author")), path)]
        for depth in reversed(range(path.count("/") + 1)):
            metadata_path = "/".join([*path.split("/")[:depth], "_metadata.yml"])
            defaults = parse_mapping(texts.get((site_id, metadata_path), "")) or {}
            author_candidates.append(
                (parse_scalar(defaults.get("author")), metadata_path)
            )
        resolved_author, author_from = next(
            (c for c in author_candidates if c[0]), (None, None)
        )
        post_date = day(parse_scalar(front_matter.get("date")))
        docs.append(
            {
                name: parse_scalar(front_matter.get(name))
                for name in ("title", "description", "author")
            }
            | {
                "site_id": site_id,
                "file_path": path,
                "post_href": f"/{path[:-4]}.html",
                "post_date": post_date,
                "date_label": post_date
                and f"{post_date:%b} {post_date.day}, {post_date.year}",
                "categories": parse_tags(front_matter.get("categories")),
                "body": body,
                "listing": front_matter.get("listing"),
                "credit": resolved_author,
                "author_from": author_from,
            }
        )
    return docs


def posts(docs: list[dict], site_id: int | None = None) -> list[dict]:
    return [
        d
        for d in docs
        if d["file_path"].startswith("posts/") and site_id in (None, d["site_id"])
    ]


def sort_documents(docs: list[dict], sort_by: str | None) -> list[dict]:
    def sort_key(doc: dict) -> tuple:
        if sort_by == "title":
            return doc["title"] is None, doc["title"] or "", doc["file_path"]
        ordinal = (doc["post_date"] or date.min).toordinal()
        return (
            doc["post_date"] is None,
            ordinal if sort_by == "date asc" else -ordinal,
            doc["file_path"],
        )

    return [
        doc | {"pos": pos}
        for pos, doc in enumerate(sorted(docs, key=sort_key), start=1)
    ]


def listings(docs: list[dict]) -> dict[tuple, list[dict]]:
    docs_by_listing = {}
    for page in docs:
        config = page["listing"]
        if isinstance(config, dict) and parse_scalar(config.get("contents")):
            included_tags = set(parse_tags(config.get("include", {}).get("categories")))
            members = [
                doc | {"listing_href": page["post_href"], "author": doc["credit"]}
                for doc in docs
                if doc["site_id"] == page["site_id"]
                if doc["file_path"].startswith(config["contents"] + "/")
                if not included_tags or included_tags & set(doc["categories"])
            ]
            docs_by_listing[page["site_id"], page["post_href"]] = sort_documents(
                members, config.get("sort")
            )
    return docs_by_listing


def browse(docs: list[dict], request: dict) -> list[dict]:
    query = (request["query_text"] or "").lower()
    matches = [
        doc
        for doc in posts(docs, request["site_id"])
        if not request["tag_name"] or request["tag_name"] in doc["categories"]
        if any(
            query in (doc[field] or "").lower()
            for field in ("date_label", "title", "credit")
        )
    ]
    page = max(request["page_no"] or 1, 1)
    size = request["page_size"] if (request["page_size"] or 0) >= 1 else 25
    page_docs = sort_documents(matches, request["sort_by"])[
        (page - 1) * size : page * size
    ]
    response_fields = {"request_id": request["request_id"], "match_count": len(matches)}
    return [doc | response_fields for doc in page_docs]

"""Encode and decode plain XLSX cell values as Arrow batches; no styles, dates or formulas.

Cube labels have low cardinality, so reads and writes both use dictionary encoding: Python handles
only the distinct cells of a batch, and Arrow expands them.

A string that exceeds the cell length limit is truncated with a marker, and the remainder is stored
under that marker in an overflow sheet. Decoding restores the full string.
"""

import html
import io
import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, count, islice
from xml.etree import ElementTree
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# XLSX limits: rows per sheet (excluding the header), sheet name length and cell text length.
MAX_ROWS = 1_048_575
MAX_NAME_LENGTH = 31
MAX_CELL_LENGTH = 32_767
OVERFLOW_SHEET = "(long texts)"

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-"
_READ_BUFFER_BYTES = 4 << 20
# Cell length is measured in UTF-16 code units, and a character may take two.
_TEXT_CHUNK_LENGTH = 16_000

# Characters XML cannot represent are escaped as _xHHHH_, as is an underscore resembling an escape.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPE_SEQUENCE = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_PLAIN_CELL = re.compile(r'( t="s")?><v>([-.0-9]+)</v>')
_ATTRIBUTE = re.compile(r"""\s(\w+)\s*=\s*["']([^"']*)""")
_CONTENT = re.compile(r"<(?:\w+:)?[tv](?:\s[^>]*)?(?:/>|(?<!/)>([^<]*))")
_PHONETIC = re.compile(r"<(\w+:)?rPh\b.*?rPh>", re.DOTALL)


def encode_workbook(
    sheets: Iterable[tuple[str, Iterable[pa.RecordBatch]]],
) -> tuple[bytes, dict[str, int]]:
    """Encode sheets, each with a header row; return the XLSX bytes and data row count per sheet."""
    buffer = io.BytesIO()
    row_counts = {}
    string_ids = defaultdict(count().__next__)
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, batches in chain(sheets, _build_overflow_sheet(string_ids)):
            name = name[:MAX_NAME_LENGTH]
            if name.lower() in map(str.lower, row_counts):
                raise ValueError(f"two sheets of one workbook would be named {name!r}")
            path = f"xl/worksheets/sheet{len(row_counts) + 1}.xml"
            row_counts[name] = _write_sheet(archive, path, batches, string_ids)
        strings = list(string_ids)
        for index, marker in _iter_overflow_markers(strings):
            strings[index] = strings[index][:_TEXT_CHUNK_LENGTH] + marker
        items = "".join(
            f'<si><t xml:space="preserve">{_escape(s)}</t></si>' for s in strings
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{_MAIN_NS}">{items}</sst>'
        )
        for path, xml in _build_package_parts(list(row_counts)).items():
            archive.writestr(path, xml)
    row_counts.pop(OVERFLOW_SHEET, None)
    return buffer.getvalue(), row_counts


def decode_workbook(
    content: bytes, columns: Sequence[str], sheet: str | None = None
) -> Iterator[tuple[str, int, list[pa.Array]]]:
    """Yield (sheet name, row offset, string arrays) per batch of the named sheet, or all sheets.

    ``columns`` are matched to headers case-insensitively; a missing column is all null.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        sheet_paths, get_string = _read_index(archive)
        if overflow_path := sheet_paths.pop(OVERFLOW_SHEET, None):
            get_string = _restore_long_strings(
                get_string,
                _read_sheet(archive, overflow_path, get_string, ["mark", "text"]),
            )
        for name, path in sheet_paths.items():
            if sheet not in (None, name):
                continue
            row_offset = 0
            for batch in _read_sheet(archive, path, get_string, columns):
                yield name, row_offset, batch
                row_offset += len(batch[0])


def _read_sheet(
    archive: ZipFile, path: str, get_string: Callable, columns: Sequence[str]
) -> Iterator[list[pa.Array]]:
    column_indices = None
    for xml, prefix in _iter_row_chunks(archive, path):
        grid, values = _parse_cell_grid(xml, prefix, get_string, column_indices)
        if column_indices is None:
            header = {(values[c] or "").lower(): i for i, c in enumerate(grid[0])}
            column_indices = [header.get(column.lower(), -1) for column in columns]
            continue
        strings, null_column = pa.array(values, pa.string()), grid.shape[1] - 1
        yield [
            strings.take(grid[:, min(index, null_column)]) for index in column_indices
        ]


def _iter_overflow_markers(strings: list[str]) -> Iterator[tuple[int, str]]:
    for index, text in enumerate(strings):
        if (
            len(text) > _TEXT_CHUNK_LENGTH
            and len(text.encode("utf-16-le")) > 2 * MAX_CELL_LENGTH
        ):
            yield index, f"… [{OVERFLOW_SHEET} #{index}]"


def _build_overflow_sheet(
    string_ids: dict[str, int],
) -> Iterator[tuple[str, list[pa.RecordBatch]]]:
    """Yield a sheet with the remainder of each oversized string, if there are any.

    Evaluated lazily, so it sees the strings added by the sheets written before it.
    """
    strings = list(string_ids)
    chunks = [
        {"mark": marker, "text": strings[index][start : start + _TEXT_CHUNK_LENGTH]}
        for index, marker in _iter_overflow_markers(strings)
        for start in range(_TEXT_CHUNK_LENGTH, len(strings[index]), _TEXT_CHUNK_LENGTH)
    ]
    if chunks:
        yield OVERFLOW_SHEET, [pa.RecordBatch.from_pylist(chunks)]


def _restore_long_strings(
    get_string: Callable, overflow_batches: Iterable[list[pa.Array]]
) -> Callable:
    """Wrap the shared string lookup so that truncated strings are returned in full."""
    chunks_by_marker = defaultdict(list)
    for markers, chunks in overflow_batches:
        for marker, chunk in zip(markers.to_pylist(), chunks.to_pylist(), strict=True):
            chunks_by_marker[marker].append(chunk)

    @cache
    def get_full_string(index: str) -> str | None:
        text = get_string(index)
        remainder = text and chunks_by_marker.get(text[_TEXT_CHUNK_LENGTH:])
        return "".join([text[:_TEXT_CHUNK_LENGTH], *remainder]) if remainder else text

    return get_full_string


def _write_sheet(
    archive: ZipFile,
    path: str,
    batches: Iterable[pa.RecordBatch],
    string_ids: dict[str, int],
) -> int:
    batches, row_count = iter(batches), 0
    # Use ZIP64 headers only if the sheet may exceed 2 GiB; old spreadsheet programs reject them.
    first_batches = list(islice(batches, 8))
    with archive.open(path, "w", force_zip64=len(first_batches) == 8) as stream:
        header = "".join(_encode_text_cells(first_batches[0].schema.names, string_ids))
        stream.write(
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData><row>{header}</row>'.encode()
        )
        for batch in chain(first_batches, batches):
            row_count += batch.num_rows
            if row_count > MAX_ROWS:
                raise ValueError(f"a sheet holds at most {MAX_ROWS} rows")
            cells = (_cells(column, string_ids) for column in batch.columns)
            xml = pc.binary_join_element_wise(
                "<row>",
                *cells,
                "</row>",
                "",
                null_handling="replace",
                null_replacement="<c/>",
            )
            stream.write(xml.buffers()[2][: pc.sum(pc.binary_length(xml)).as_py()])
        stream.write(b"</sheetData></worksheet>")
    return row_count


def _cells(column: pa.Array, string_ids: dict[str, int]) -> pa.Array:
    strings = column if pa.types.is_string(column.type) else column.cast(pa.string())
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        numbers = pc.if_else(pc.is_finite(column), strings, None)
        return pc.binary_join_element_wise("<c><v>", numbers, "</v></c>", "")
    encoded = strings.dictionary_encode()
    cells = _encode_text_cells(encoded.dictionary.to_pylist(), string_ids)
    return pa.array(cells, pa.string()).take(encoded.indices)


def _encode_text_cells(strings: list[str], string_ids: dict[str, int]) -> list[str]:
    """Return cell XML referencing the shared string table, which assigns IDs to new strings."""
    return [f'<c t="s"><v>{string_ids[text]}</v></c>' for text in strings]


def _build_package_parts(names: list[str]) -> dict[str, str]:
    def render_per_sheet(template: str) -> str:
        return "".join(
            template.format(i, html.escape(name)) for i, name in enumerate(names, 1)
        )

    rels_template = (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">%s</Relationships>'
    )
    rel_template = f'<Relationship Id="r%s" Type="{_RELATIONSHIPS_NS}/%s" Target="%s"/>'
    part_template = f'<Override PartName="%s" ContentType="{_MEDIA_TYPE_PREFIX}officedocument.spreadsheetml.%s+xml"/>'
    sheets_xml = render_per_sheet('<sheet name="{1}" sheetId="{0}" r:id="r{0}"/>')
    workbook_rels = rel_template % (0, "sharedStrings", "sharedStrings.xml")
    workbook_rels += render_per_sheet(
        rel_template % ("{0}", "worksheet", "worksheets/sheet{0}.xml")
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}package.relationships+xml"/>'
        + part_template % ("/xl/workbook.xml", "sheet.main")
        + part_template % ("/xl/sharedStrings.xml", "sharedStrings")
        + render_per_sheet(part_template % ("/xl/worksheets/sheet{0}.xml", "worksheet"))
        + "</Types>",
        "_rels/.rels": rels_template
        % (rel_template % (1, "officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": rels_template % workbook_rels,
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
    }


def _read_index(archive: ZipFile) -> tuple[dict[str, str], Callable[[str], str | None]]:
    """Return the archive paths by sheet name, and a function to get a shared string by index."""
    paths_by_id, string_items = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(posixpath.join("/xl", relationship.get("Target")))[1:]
        paths_by_id[relationship.get("Id")] = path
        if relationship.get("Type").endswith("/sharedStrings"):
            string_items = re.split(r"<(?:\w+:)?si\b", archive.read(path).decode())[1:]
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )
    sheet_paths = {
        sheet.get("name"): paths_by_id[sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")]
        for sheet in sheets
    }
    return sheet_paths, cache(lambda index: _extract_text(string_items[int(index)]))


def _iter_row_chunks(archive: ZipFile, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (XML, namespace prefix) for a sheet's first row, then for chunks of complete rows."""
    with archive.open(path) as stream:
        buffer, start_tag, find_boundary = b"", None, bytes.find
        while chunk := stream.read(_READ_BUFFER_BYTES):
            buffer += chunk
            if not start_tag and (
                start_tag := re.search(rb"<(\w+:|)sheetData\s*>", buffer)
            ):
                buffer = buffer[start_tag.end() :]
            while (
                start_tag
                and (end := find_boundary(buffer, b"</%srow>" % start_tag[1])) > 0
            ):
                yield buffer[:end], start_tag[1]
                buffer, find_boundary = buffer[end:], bytes.rfind


def _parse_cell_grid(
    xml: bytes, prefix: bytes, get_string: Callable, column_indices: list[int] | None
) -> tuple[np.ndarray, list]:
    """Return a 2D grid of indices and the values they refer to; the last column is always null."""
    rows = pc.split_pattern(
        pa.array([xml], pa.large_binary()), b"<%srow" % prefix
    ).flatten()[1:]
    fragments = pc.split_pattern(rows, b"<%sc" % prefix)
    row_idx = pc.list_parent_indices(fragments).to_numpy()
    position = np.arange(len(row_idx)) - fragments.offsets.to_numpy()[row_idx] - 1
    # Without cell references, position equals column index, so unneeded columns can be pruned.
    is_cell = position >= 0
    if column_indices and b"r=" not in xml:
        is_cell &= np.isin(position, column_indices)
    cells = fragments.flatten().filter(is_cell).dictionary_encode()
    row_idx = row_idx[is_cell]
    position = position[is_cell]
    value_idx = cells.indices.to_numpy()
    parsed = [
        _read_cell(fragment.decode(), get_string)
        for fragment in cells.dictionary.to_pylist()
    ]

    # An explicit cell reference may skip blank cells, which also shifts the rest of the row.
    explicit_col = np.array([col_idx for col_idx, _ in parsed], int)[value_idx]
    shift = np.maximum.accumulate(
        (row_idx << 16) + np.maximum(explicit_col - position, 0)
    ) - (row_idx << 16)
    col_idx = position + shift
    grid = np.full((len(rows), col_idx.max(initial=-1) + 2), len(parsed))
    grid[row_idx, col_idx] = value_idx
    return grid, [*(value for _, value in parsed), None]


def _read_cell(fragment: str, get_string: Callable) -> tuple[int, str | None]:
    """Return a cell's column index (-1 if it has no cell reference) and its value."""
    if match := _PLAIN_CELL.match(fragment):
        return -1, get_string(match[2]) if match[1] else match[2]
    tag, _, body = fragment.partition(">")
    attributes = dict(_ATTRIBUTE.findall(tag))
    value = _extract_text(body)
    column = 0
    for letter in attributes.get("r", "").rstrip("0123456789"):
        column = column * 26 + ord(letter) - ord("A") + 1
    return column - 1, (
        get_string(value) if value and attributes.get("t") == "s" else value
    )


def _extract_text(xml: str) -> str | None:
    """Extract the value or concatenated text runs from a cell or shared string."""
    runs = _CONTENT.findall(_PHONETIC.sub("", xml) if "rPh" in xml else xml)
    text = html.unescape("".join(runs))
    return (
        _ESCAPE_SEQUENCE.sub(lambda match: chr(int(match[1], 16)), text)
        if runs
        else None
    )


def _escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(
        lambda match: f"_x{ord(match[0]):04X}_", html.escape(text, False)
    )

"""Reference CSV parser that reads each file sequentially, favouring simplicity over speed."""

import re

from pitchledger.schema import RECORD_SCHEMA

_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n]*?))(,|\r?\n|\Z)')
_LINE = re.compile(r"([^\n]*?)(\r?\n|\Z)")
_TYPE_PARSERS = {
    "string": ("(?s).*", str),
    "double": (r"-?[0-9]+(\.[0-9]+)?", float),
    "boolean": ("(?i)true|false", lambda text: text.lower() == "true"),
}


def parse_files(files: list[dict]) -> list[dict]:
    """Return one row per record or rejected file; `text` holds the raw input unless accepted."""
    return [
        {
            "file_id": file["file_id"],
            "file_name": file["file_name"],
            **dict.fromkeys(RECORD_SCHEMA),
            **row,
        }
        for file in files
        for row in _parse(file["content"].removeprefix("\ufeff"))
    ]


def _parse_record_at(text: str, offset: int) -> tuple[list[str], int, int]:
    """Return (fields, end offset, next record offset), with no fields if quoting is malformed."""
    fields = []
    while field := _FIELD.match(text, offset):
        fields.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        offset = field.end()
        if field[3] != ",":
            return fields, field.start(3), offset
    return [], offset, offset


def _parse(text: str):
    first_line = _LINE.match(text)
    header = _parse_record_at(first_line[1], 0)[0]
    offset = first_line.end()
    if any(header.count(name) != 1 for name in RECORD_SCHEMA):
        yield {"line_no": 1, "status": "bad_header", "text": text}
        return
    while offset < len(text):
        line = _LINE.match(text, offset)
        line_no = text.count("\n", 0, offset) + 1
        fields, end, next_offset = _parse_record_at(text, offset)
        if len(fields) == len(header):
            yield {
                "line_no": line_no,
                **_validate_record(dict(zip(header, fields)), text[offset:end]),
            }
            offset = next_offset
            continue
        if line[1]:
            yield {"line_no": line_no, "status": "malformed", "text": line[1]}
        offset = line.end()


def _validate_record(fields: dict[str, str], text: str) -> dict:
    parsers = {
        n: _TYPE_PARSERS[dtype]
        for n, dtype in RECORD_SCHEMA.items()
        if fields[n] not in ("", "NA")
    }
    if not all(
        re.fullmatch(pattern, fields[name]) for name, (pattern, _) in parsers.items()
    ):
        return {"status": "bad_value", "text": text}
    values = {name: convert(fields[name]) for name, (_, convert) in parsers.items()}
    return {"status": "accepted", "text": None, **values}

"""Reference parser that reads tender reports sequentially with Python's csv module."""

import csv
import io
import re

import pyarrow as pa

from gridseries.plans.contracts.reports import MW_HEADINGS, NOTE_HEADINGS, TEXT_HEADINGS

DECIMAL = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")

csv.field_size_limit(10_000_000)


def parse_file(
    file_name: str, content: bytes
) -> tuple[str, list[str] | None, list[dict[str, str | None]]]:
    """Return a file's parse status, header and records keyed by column heading."""
    if not file_name.endswith(".csv") or not content:
        return "empty" if file_name.endswith(".csv") else "ignored", None, []
    is_utf16 = content[:2] in (b"\xff\xfe", b"\xfe\xff")
    try:
        text = content.decode("utf-16" if is_utf16 else "utf-8-sig")
    except UnicodeDecodeError:
        return "unreadable", None, []
    lines = [
        line
        for line in csv.reader(
            io.StringIO(text, newline=""), delimiter="\t" if is_utf16 else ","
        )
        if line
    ]
    header, *records = lines or [[]]
    values = [
        [None if field in ("", "NA", "N/A", "-") else field for field in record]
        for record in records
    ]
    return (
        "utf16" if is_utf16 else "utf8",
        header,
        [dict(zip(header, record)) for record in values],
    )


def read_tenders(files: pa.Table) -> pa.Table:
    """Return the records from all readable files, including records with no start date."""
    text_cols = TEXT_HEADINGS | NOTE_HEADINGS
    rows = []
    for file in files.to_pylist():
        for number, record in enumerate(
            parse_file(file["file_name"], file["content"])[2], 1
        ):
            row = (
                file
                | {"record_number": number}
                | {name: record.get(heading) for name, heading in text_cols.items()}
            )
            for name, heading in MW_HEADINGS.items():
                text = (record.get(heading) or "").strip(" ")
                row[name] = float(text) if DECIMAL.fullmatch(text) else None
            rows.append(row | {"service": "FFR"})
    fields = [("file_id", pa.int64()), ("record_number", pa.int32())]
    fields += [(name, pa.string()) for name in ("file_name", "service", *text_cols)]
    return pa.Table.from_pylist(
        rows, pa.schema(fields + [(name, pa.float64()) for name in MW_HEADINGS])
    )

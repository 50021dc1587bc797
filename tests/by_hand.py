"""Pure-Python reference implementation of the schema-less loader, using the json module on one file at a time."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import permutations

TIMESTAMP_PATTERNS = (
    r"\d{4}-\d\d-\d\d",
    r"\d\d/\d\d/\d{4}",
    r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d",
)
VALUE_COLUMNS = ("long_value", "double_value", "time_value", "text_value", "json_value")


def parse_records(body):
    """Parse a JSON object, JSON array or JSON Lines file into records. Raises ValueError if it is malformed."""
    text = body.decode()
    try:
        parsed = json.loads(text)
        records = parsed if isinstance(parsed, list) else [parsed]
    except ValueError:
        records = [json.loads(line) for line in text.split("\n") if line.strip()]
    if not all(isinstance(record, dict) for record in records):
        raise ValueError("not objects")
    return records


def _flatten_fields(keyed_records, prefix=""):
    values_by_field = defaultdict(list)
    for row_key, record in keyed_records:
        for field, value in record.items():
            values_by_field[field] += [] if value is None else [(row_key, value)]
    for field, keyed_values in values_by_field.items():
        if keyed_values and all(isinstance(value, dict) for _, value in keyed_values):
            yield from _flatten_fields(keyed_values, f"{prefix}{field}_")
        else:
            yield prefix + field, keyed_values


def flatten_to_columns(keyed_records):
    """By flat name, the ``(place, value)`` pairs of ``(place, record)`` pairs. Raises ValueError if names collide."""
    columns = list(_flatten_fields(keyed_records))
    if len(dict(columns)) < len(columns):
        raise ValueError("names collide")
    return dict(columns)


def _strip_utc(text):
    return re.sub(r"\s*UTC\s*", "", text).strip()


def _parse_timestamp(text):
    text = re.sub(r"^(\d\d)/(\d\d)/(\d{4})(?= |$)", r"\3-\1-\2", _strip_utc(text))
    text = re.sub(r"^(\d{4})/(\d\d)/(\d\d) ", r"\1-\2-\3 ", text)
    try:
        parsed = datetime.fromisoformat(
            re.fullmatch(r"[\d-]{10}([ T][\d:]{8}(\.\d+)?(Z|[+-][\d:]{5})?)?", text)[0]
        )
    except (TypeError, ValueError):
        return None
    parsed = parsed.astimezone(UTC) if parsed.tzinfo else parsed
    return parsed.replace(tzinfo=None, microsecond=parsed.microsecond // 1000 * 1000)


def _to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def infer_typed_values(values):
    """Return a column's inferred type, value column and converted values, given its non-null JSON values in order."""
    value_types = set(map(type, values))
    if value_types == {bool}:
        return "tinyint", "long_value", list(map(int, values))
    if value_types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        return "bigint", "long_value", values
    if float in value_types and value_types <= {int, float}:
        return (
            "double",
            "double_value",
            [float(value) if value == value else None for value in values],
        )
    if list in value_types:
        return (
            "string",
            "json_value",
            [_to_compact_json(value) if value == value else None for value in values],
        )
    texts = [
        (
            value
            if isinstance(value, str)
            else _to_compact_json(value) if value == value else None
        )
        for value in values
    ]
    if any(re.search(r"\bUTC\b", text) for text in texts if text):
        texts = [text and _strip_utc(text) for text in texts]
    sample = [text for text in texts if text is not None][:100]
    if any(
        5 * sum(bool(re.match(regex, text)) for text in sample) > 4 * len(sample)
        for regex in TIMESTAMP_PATTERNS
    ):
        return (
            "timestamp_ntz",
            "time_value",
            [_parse_timestamp(text or "") for text in texts],
        )
    return "string", "text_value", texts


def records_to_cells(keyed_records):
    """The non-null cells of ``(place, record)`` pairs, each starting with its place; none if names collide."""
    try:
        columns = flatten_to_columns(keyed_records)
    except ValueError:
        return Counter()
    cells = Counter()
    for name, keyed_values in columns.items():
        data_type, value_col, typed_values = infer_typed_values(
            [value for _, value in keyed_values]
        )
        for (row_key, _), value in zip(keyed_values, typed_values):
            if value is not None:
                cells[
                    *row_key,
                    name,
                    data_type,
                    *(value if col == value_col else None for col in VALUE_COLUMNS),
                ] += 1
    return cells


def collect_cells(cells_df):
    """Collect a DataFrame of cells into a Counter, normalizing JSON whitespace to match :func:`records_to_cells`."""
    return Counter(
        (*row[:-1], row[-1] and _to_compact_json(json.loads(row[-1])))
        for row in cells_df.collect()
    )


def parse_valid_files(lines):
    """Yield each file's key and ``((key, line_no), record)`` pairs from ``(key, line_no, line)`` rows.

    Malformed files are skipped.
    """
    lines_by_file = defaultdict(list)
    for key, line_no, line in sorted(lines):
        lines_by_file[key] += [((key, line_no), line)] if line.strip() else []
    for key, keyed_lines in lines_by_file.items():
        try:
            records = [(row_key, json.loads(line)) for row_key, line in keyed_lines]
            flatten_to_columns(records)
        except (ValueError, AttributeError):
            continue
        yield key, records


def expected_file_cells(lines):
    return sum(
        (records_to_cells(records) for _, records in parse_valid_files(lines)),
        Counter(),
    )


def expected_child_cells(lines):
    cells = Counter()
    for key, records in parse_valid_files(lines):
        for name, keyed_values in flatten_to_columns(records).items():
            cells += records_to_cells(
                (
                    (key, name, line_no, position),
                    element if isinstance(element, dict) else {"value": element},
                )
                for (_, line_no), value in keyed_values
                for position, element in enumerate(
                    value if isinstance(value, list) else [], start=1
                )
            )
    return cells


def links(columns):
    """Return the expected links table (foreign key candidates), given a list of values per ``(table, column)``."""
    counts = {
        name: Counter(value for value in values if value is not None)
        for name, values in columns.items()
    }
    rows = set()
    for (child, fk), (parent, pk) in permutations(counts.items(), 2):
        if child[0] != parent[0] and (shared := len(fk.keys() & pk.keys())):
            orphans = sum(fk[value] for value in fk.keys() - pk)
            duplicates = sum(n > 1 for n in pk.values())
            rows.add(
                (
                    *child,
                    *parent,
                    len(fk),
                    len(pk),
                    shared,
                    orphans,
                    duplicates,
                    shared / len(fk),
                )
            )
    return rows

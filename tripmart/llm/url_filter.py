"""Allow or block pages by host and path without joining pages to rules.

Each URL generates a few candidate rule keys. The candidate keys of all pages form the universe of a Bloom filter
cascade, which gives each task an exact membership test against the rules. Skewed hosts add no extra cost.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    transform,
    translate,
)

from tripmart.llm.bloom_cascade import BloomCascade
from tripmart.llm.tasks import Columns, make_text_udf, sanitize_text
from tripmart.session import materialize

VERDICTS = ("allow", "block")
RULE_SCHEMA = "verdict string, host string, path string"

# A cascade with this many rules uses at most about 150 MB, regardless of the number of pages.
MAX_RULES = 25_000_000

_URL = r"://([^/?#]*)([^?#]*)"


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _candidate_rule_keys(shapes: list[tuple[str, int, int]]) -> Column:
    """Build the rule keys that could match ``host`` and ``path`` for each (verdict, label count, path length) shape."""
    shapes_json = json.dumps(
        [[VERDICTS.index(verdict), *rest] for verdict, *rest in shapes]
    )
    all_shapes = from_json(lit(shapes_json), "array<array<int>>")
    valid_shapes = F.filter(
        all_shapes,
        lambda shape: (shape[1] <= col("labels")) & (shape[2] <= length("path")),
    )
    return transform(
        valid_shapes,
        lambda shape: _key(
            get(lit(list(VERDICTS)), shape[0]),
            call_function("substring_index", col("host"), lit("."), -shape[1]),
            left("path", shape[2]),
        ),
    )


def _make_longest_match_udf(
    pages: DataFrame, cascade: BloomCascade
) -> Callable[..., Column]:
    broadcast_cascade = pages.sparkSession.sparkContext.broadcast(cascade)

    def find_longest_match(_: pa.Array, keys: pa.Array) -> Columns:
        flat_keys = keys.flatten()
        rows = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
        match_indices = np.flatnonzero(broadcast_cascade.value.contains(flat_keys))
        longest = [""] * len(keys)
        for row, key in zip(
            rows[match_indices], flat_keys.take(match_indices).to_pylist()
        ):
            longest[row] = max(longest[row], key, key=lambda k: (len(k), k))
        return {"key": [key or None for key in longest]}

    return make_text_udf(pages.sparkSession, find_longest_match, "key string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased; the
    path continues to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` (null, empty or starting with ``/``). A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, and block
    wins ties; unmatched pages get ``default``. Rules without a host are ignored. If there are more than
    ``max_rules`` rules, they are split into several cascades, which are applied sequentially.
    """
    rules = rules.filter("host != ''").withColumns(
        {"host": _lowercase_ascii(col("host")), "path": sanitize_text("path")}
    )
    is_valid = expr(
        "bool_and(left(path, 1) IN ('', '/') AND NOT contains(host, '/')) AS valid"
    )
    rules_by_shape = rules.groupBy(
        "verdict", _count_host_labels(col("host")), length("path")
    )
    shapes = rules_by_shape.agg(expr("count(*) AS rules"), is_valid).collect()
    if default not in VERDICTS or not all(
        shape.valid and shape.verdict in VERDICTS for shape in shapes
    ):
        raise ValueError(
            "Verdicts must be allow or block, paths must start with a slash, and hosts must have none."
        )
    rule_keys_df = rules.select(
        _key(col("verdict"), col("host"), col("path")).alias("key")
    )

    host, path = (regexp_extract(sanitize_text("url"), _URL, group) for group in (1, 2))
    parsed_df = pages.select(
        "page_id", _lowercase_ascii(host).alias("host"), path.alias("path")
    )
    result_df = parsed_df.withColumns(
        {"labels": _count_host_labels(col("host")), "key": lit(None).cast("string")}
    )
    candidate_keys = _candidate_rule_keys([tuple(shape[:3]) for shape in shapes])
    universe_df = result_df.select(explode(candidate_keys).alias("key"))
    num_shards = -(-sum(shape.rules for shape in shapes) // max_rules)
    for shard in range(num_shards):
        cascade = BloomCascade.build(
            rule_keys_df.filter(f"pmod(xxhash64(key), {num_shards}) = {shard}"),
            universe_df,
        )
        result_df = result_df.withColumn(
            "found",
            _make_longest_match_udf(pages, cascade)("path", candidate_keys)["key"],
        )
        longest_key = expr(
            "greatest(struct(length(key) AS n, key), struct(length(found) AS n, found AS key)).key"
        )
        result_df = result_df.withColumn("key", longest_key).drop("found")
        if shard + 1 < num_shards:
            result_df = materialize(result_df, "judged-urls")
    verdict_expr = f"coalesce(substring_index(key, ' ', 1), '{default}') AS verdict"
    return result_df.selectExpr(
        "page_id",
        "host",
        "path",
        "substring(key, instr(key, ' ') + 1) AS rule",
        verdict_expr,
    )

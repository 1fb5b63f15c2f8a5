"""Profile the paths and types in JSON documents of any depth.

Documents are first normalized to a shape, in which string values are empty and numbers are zero. Most documents share
a few shapes, so only the distinct shapes are shuffled and then flattened, one nesting level at a time.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_replace,
    substring,
    to_json,
    try_parse_json,
    udf,
    when,
)

from tillhouse.functions.json_text import NUMBER_PATTERN, STRING_BODY_PATTERN, tokenize
from tillhouse.operators.documents import is_json
from tillhouse.operators.partitioning import (
    with_optimizer_barrier,
    repartition_if_small,
)
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# Maps the first character of a shape to its JSON type.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Each nesting level costs a Spark job. Levels beyond this depth are handled in a single job by a Python UDF.
_MAX_NATIVE_DEPTH = 16


def count_paths(
    df: DataFrame, text_column: str, group_column: str, time_column: str
) -> DataFrame:
    """Return `occurrences`, `documents`, `first_seen` and `last_seen` per `group_column` value, `path` and `json_type`.

    Invalid JSON is ignored.
    """
    shapes = materialize(
        repartition_if_small(df)
        .select(
            group_column,
            time_column,
            with_optimizer_barrier(
                when(is_json(text_column), _json_shape(text_column))
            ).alias("shape"),
        )
        .where(col("shape").isNotNull())
        .groupBy(group_column, "shape")
        .agg(
            F.count("*").alias("copies"),
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
        )
        .withColumn("shape_id", monotonically_increasing_id())
    )
    return (
        reduce(DataFrame.unionByName, _count_paths_by_level(shapes))
        .groupBy("shape_id", "path", "json_type")
        .agg(F.sum("times").alias("times"))
        .join(shapes.drop("shape"), "shape_id")
        .groupBy(group_column, "path", "json_type")
        .agg(
            F.sum(col("times") * col("copies")).alias("occurrences"),
            F.sum("copies").alias("documents"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _json_shape(text_column: str) -> Column:
    stripped = regexp_replace(
        text_column,
        rf'("{STRING_BODY_PATTERN}")\s*+(:)|("){STRING_BODY_PATTERN}(")|\s++',
        "$1$2$3$4",
    )
    return regexp_replace(
        stripped,
        rf'\G(?<before>(?:"{STRING_BODY_PATTERN}"|[^"\d-]++)*+){NUMBER_PATTERN}',
        "${before}0",
    )


def _count_paths_by_level(shapes: DataFrame) -> Iterator[DataFrame]:
    """Yield partial counts (`times`) by `shape_id`, `path` and `json_type`, for the caller to sum."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    json_type = type_map[substring("shape", 1, 1)]
    parsed = try_parse_json("shape")
    level_df = shapes.select("shape_id", lit("$").alias("path"), "shape")
    if not (unparsed_df := level_df.where(parsed.isNull())).isEmpty():
        yield _walked(unparsed_df)
    level_df = level_df.where(parsed.isNotNull())
    for _ in range(_MAX_NATIVE_DEPTH):
        yield level_df.select(
            "shape_id", "path", json_type.alias("json_type"), lit(1).alias("times")
        )
        containers = level_df.where(json_type.isin("object", "array")).withColumn(
            "container", parsed
        )
        if containers.isEmpty():
            return
        children = containers.lateralJoin(
            shapes.sparkSession.tvf.variant_explode(col("container").outer())
        )
        path = concat("path", coalesce(concat(lit("."), "key"), lit("[]")))
        level_df = materialize(
            children.select(
                "shape_id", path.alias("path"), to_json("value").alias("shape")
            )
        )
    yield _walked(level_df)


def _walked(level_df: DataFrame) -> DataFrame:
    count_paths_udf = udf(
        _count_nested_paths,
        "array<struct<path: string, json_type: string, times: int>>",
        useArrow=False,
    )
    return level_df.select(
        "shape_id", inline(count_paths_udf("path", expr(tokenize("shape"))))
    )


def _count_nested_paths(path: str, tokens: Sequence[str]) -> list[tuple[str, str, int]]:
    path_counts, path_stack = Counter(), []
    for token, next_token in zip(tokens, [*tokens[1:], ""]):
        if next_token == ":":
            path = f"{path_stack[-1]}.{json.loads(token)}".encode(
                errors="replace"
            ).decode()
        elif token in ("}", "]"):
            path_stack.pop()
        elif token == ",":
            path = f"{path_stack[-1]}[]"
        elif token != ":":
            path_counts[path, _JSON_TYPES[token[0]]] += 1
            if token in ("{", "["):
                path_stack.append(path)
                path += "[]"
    return [(*key, count) for key, count in path_counts.items()]

"""Extract typed fields from schemaless JSON documents."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.functions import json_text
from tillhouse.operators.partitioning import (
    with_optimizer_barrier,
    repartition_if_small,
)

# Matches member values that Spark would parse as a double: numbers with over 38 digits or an exponent.
_INEXACT_NUMBER = r":\s*+-?(?:[\d.]{39}|[\d.]++[eE])"
# Shorter input can't hit any of Spark's JSON parser limits, the lowest of which is 1,000 digits in a number.
_PARSER_SAFE_LENGTH = 990


def is_json(text_column: str) -> Column:
    """Return whether the text is exactly one valid JSON value, of any size, with no duplicate keys in any object."""
    return _has_valid_sentinel(
        _parse_with_sentinel(text_column), text_column
    ) | _is_json_fallback(text_column)


def _is_json_fallback(text_column: str) -> Column:
    """Revalidate text that Spark's parser may have rejected for exceeding its limits."""
    is_valid_sql = json_text.is_valid_json(json_text.tokenize(text_column))
    return expr(
        f"if(octet_length({text_column}) > {_PARSER_SAFE_LENGTH}, {is_valid_sql}, false)"
    )


def _parse_with_sentinel(text_column: str) -> Column:
    """Parse the text as the first element of an array, followed by its own hash as a sentinel.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second element only
    if the text contains exactly one value.
    """
    sentinel = xxhash64(text_column).cast("string")
    return try_parse_json(concat(lit("["), text_column, lit(","), sentinel, lit("]")))


def _has_valid_sentinel(parsed: Column | str, text_column: str) -> Column:
    return try_variant_get(parsed, "$[1]", "long").eqNullSafe(xxhash64(text_column))


@dataclass(frozen=True)
class Field:
    """A field to extract from a JSON object or its nested object `within`. It stays a string unless `convert` is set."""

    name: str
    convert: Callable[[Column], Column] | None = None
    within: str | None = None

    @property
    def path(self) -> str:
        """The dotted path to the field, such as `location.city`."""
        return f"{self.within}.{self.name}" if self.within else self.name

    def text(self, parent: Column) -> Column:
        """Return strings unescaped and other values as compact JSON, or null if the field is missing or JSON null."""
        return (parent[self.within] if self.within else parent)[self.name]

    def value(self, parent: Column) -> Column:
        """Return the typed value, or null if it is missing or fails conversion."""
        text = self.text(parent)
        return (self.convert(text) if self.convert else text).alias(self.name)

    def fails(self, parent: Column) -> Column:
        """Return whether the value is present but fails conversion."""
        return self.text(parent).isNotNull() & self.value(parent).isNull()


def has_conversion_failure(parent: Column, fields: Sequence[Field]) -> Column:
    """Return whether any of an object's fields is present but fails conversion."""
    return reduce(or_, (field.fails(parent) for field in fields if field.convert))


def conversion_failures(
    parent: Column, fields: Sequence[Field], line_no: Column
) -> Column:
    """Return an array with a struct of `field_name`, `line_no` and `bad_value` for each failed conversion."""
    failures = (
        when(
            field.fails(parent),
            struct(
                lit(field.name).alias("field_name"),
                line_no.cast("int").alias("line_no"),
                field.text(parent).alias("bad_value"),
            ),
        )
        for field in fields
        if field.convert
    )
    return array_compact(F.array(*failures))


@dataclass(frozen=True)
class DocumentSchema:
    """The schema of a document type: its own `fields` and the `element_fields` of one `array` of objects."""

    fields: tuple[Field, ...]
    array: str | None = None
    element_fields: tuple[Field, ...] = ()
    text_column: str = "raw_data"

    def parse(self, df: DataFrame) -> DataFrame:
        """Add a `document` struct with each field as a string, parsing and traversing the JSON once.

        Invalid JSON yields no fields, nor does a value of another type where an object or the array is expected.
        """
        return (
            repartition_if_small(df)
            .withColumn("_sealed", _parse_with_sentinel(self.text_column))
            .withColumn("_walked", self._walked)
            .withColumn("_document", self._document)
            .select(*df.columns, with_optimizer_barrier("_document").alias("document"))
        )

    def reread(self, df: DataFrame) -> DataFrame:
        """Like `parse`, but preserve source formatting even in fields with a converter. Use on a few valid documents."""
        return df.withColumn("document", with_optimizer_barrier(self._from_source))

    @cached_property
    def _walked(self) -> Column:
        array_ddls = (
            [f"{self.array}: array<{_string_struct_ddl(self.element_fields)}>"]
            if self.array
            else []
        )
        document = try_variant_get(
            "_sealed", "$[0]", _string_struct_ddl(self.fields, *array_ddls)
        )
        return when(_has_valid_sentinel("_sealed", self.text_column), document)

    @cached_property
    def _document(self) -> Column:
        """The document, read from source if the variant may have rounded numbers, sorted keys or written `1.0` as `1`."""
        parsed = col("_walked")
        field_texts = {field: field.text(parsed) for field in self.fields}
        field_texts |= {
            field: field.text(parsed[self.array]) for field in self.element_fields
        }
        combined_text = concat_ws(
            "\n",
            lit(""),
            *(text for field, text in field_texts.items() if not field.convert),
        )
        may_differ = combined_text.rlike(r"\n(?:[{\[]|[\d.-]++(?!.))") | col(
            self.text_column
        ).rlike(_INEXACT_NUMBER)
        needs_fallback = when(
            parsed.isNull(), _is_json_fallback(self.text_column)
        ).otherwise(may_differ)
        return when(needs_fallback, self._from_source).otherwise(parsed)

    @cached_property
    def _from_source(self) -> Column:
        array_exprs = {}
        if self.array:
            elements = json_text.array_elements(
                json_text.get_member("members", f"'{self.array}'")
            )
            array_exprs[self.array] = (
                f"transform({elements}, element -> {_struct_from_tokens_sql('element', self.element_fields)})"
            )
        return expr(
            _struct_from_tokens_sql(
                json_text.tokenize(self.text_column), self.fields, **array_exprs
            )
        )


def _string_struct_ddl(fields: Sequence[Field], *extra_ddls: str) -> str:
    def get_field_ddls(parent: str | None) -> list[str]:
        return [f"{field.name}: string" for field in fields if field.within == parent]

    parents = dict.fromkeys(field.within for field in fields if field.within)
    nested_ddls = [
        f"{parent}: struct<{', '.join(get_field_ddls(parent))}>" for parent in parents
    ]
    return f"struct<{', '.join([*get_field_ddls(None), *nested_ddls, *extra_ddls])}>"


def _struct_from_tokens_sql(
    tokens: str, fields: Sequence[Field], **extra_exprs: str
) -> str:
    """Build SQL to read an object's tokens as a `_string_struct_ddl` struct. `extra_exprs` may reference its `members`."""
    names = [field.name for field in fields if not field.within]
    field_exprs = {name: f"texts[{index}]" for index, name in enumerate(names)}
    for parent in dict.fromkeys(field.within for field in fields if field.within):
        nested_fields = [
            Field(field.name) for field in fields if field.within == parent
        ]
        field_exprs[parent] = _struct_from_tokens_sql(
            json_text.get_member("members", f"'{parent}'"), nested_fields
        )
    struct_args = ", ".join(
        f"'{name}', {value}" for name, value in (field_exprs | extra_exprs).items()
    )
    quoted_names = ", ".join(f"'{name}'" for name in names)
    texts_sql = f"transform(array({quoted_names}), wanted -> {json_text.as_text(json_text.get_member('members', 'wanted'))})"
    struct_sql = (
        json_text.bind("texts", texts_sql, f"named_struct({struct_args})")
        if names
        else f"named_struct({struct_args})"
    )
    return json_text.bind("members", json_text.object_members(tokens), struct_sql)

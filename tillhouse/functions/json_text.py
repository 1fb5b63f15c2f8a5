"""SQL expressions that parse raw JSON text, for the rare documents that Spark cannot parse losslessly.

Spark's parser converts long numbers and exponents to doubles, sorts object members, and rejects valid documents with
very long strings, keys or numbers, very deep nesting or a size over 128 MB. These expressions operate on an array of
tokens instead. They have no such limits, but are far slower. Each function takes and returns SQL expression strings.
"""

STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Any non-whitespace character outside a scalar value becomes a single-character token.
_TOKEN_PATTERN = rf'"{STRING_BODY_PATTERN}"|{NUMBER_PATTERN}|true|false|null|[^ \t\r\n]'
# Matches a chunk small enough for Spark to unescape in one call, without splitting an escape or a surrogate pair.
_STRING_CHUNK_PATTERN = r"(?:[^\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000000}+"


def bind(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def tokenize(text: str) -> str:
    """Split JSON text into verbatim string, number, keyword and punctuation tokens."""
    return f"regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)"


def _unescape(token: str) -> str:
    chunks = f"regexp_extract_all(body, r'{_STRING_CHUNK_PATTERN}', 0)"
    decoded = f"""array_join(transform({chunks}, s -> get_json_object(concat('["', s, '"]'), '$[0]')), '')"""
    return bind(
        "body",
        f"substr({token}, 2, length({token}) - 2)",
        f"if(contains(body, chr(92)), {decoded}, body)",
    )


def is_valid_json(tokens: str) -> str:
    """Check that the tokens form exactly one valid JSON value with no duplicate object keys. Never returns null.

    The parser state's `open` field is a stack of unclosed containers, innermost first. Each entry consists of the
    container's closing bracket, the hashes of its keys and a slash.
    """

    def state(expected: str, stack: str = "s.open") -> str:
        return f"named_struct('wants', {expected}, 'open', {stack})"

    expects_value = "endswith(s.wants, 'value')"
    is_multichar = "length(left(t, 2)) > 1"
    state_after_key = state("':'", "concat('}', digest, substr(s.open, 2))")
    is_duplicate_key = "contains(substring_index(s.open, '/', 1), digest)"
    transitions = {
        f"{expects_value} AND t = '{{'": state("'first name'", "concat('}/', s.open)"),
        f"{expects_value} AND t = '['": state("'first value'", "concat(']/', s.open)"),
        f"{expects_value} AND ({is_multichar} OR t >= '0' AND t <= '9')": state(
            "'more'"
        ),
        f"endswith(s.wants, 'name') AND {is_multichar} AND startswith(t, '\"')": bind(
            "digest",
            f"md5({_unescape('t')})",
            f"if({is_duplicate_key}, NULL, {state_after_key})",
        ),
        "s.wants = ':' AND t = ':'": state("'value'"),
        "s.wants = 'more' AND t = ',' AND s.open != ''": state(
            "if(startswith(s.open, '}'), 'name', 'value')"
        ),
        "s.wants IN ('more', 'first name', 'first value') AND t = left(s.open, 1)": state(
            "'more'", "substr(s.open, instr(s.open, '/') + 1)"
        ),
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {next_state}"
        for condition, next_state in transitions.items()
    )
    initial_state = state("'value'", "''")
    accept_state = state("'more'", "''")
    return f"(aggregate({tokens}, {initial_state}, (s, t) -> CASE {when_clauses} END) <=> {accept_state})"


def _split_children(tokens: str, open_bracket: str) -> str:
    """Split a valid JSON value's tokens on top-level commas; null unless it starts with `open_bracket`."""

    def find_commas(excluded_brackets: str) -> str:
        filtered_tokens = f"filter(ts, t -> NOT contains('{excluded_brackets}', t))"
        return f"filter(transform({filtered_tokens}, (t, i) -> if(t = ',', i, -1)), i -> i >= 0)"

    # A comma's nesting depth is its index with closing brackets removed minus its index with opening brackets removed.
    depths = f"zip_with({find_commas(']}')}, {find_commas('[{')}, (one, other) -> one - other)"
    top_level_commas = f"filter(zip_with({find_commas('')}, {depths}, (i, depth) -> if(depth = 1, i, -1)), i -> i >= 0)"
    children = bind(
        "cuts",
        f"concat(array(0), {top_level_commas}, array(size(ts) - 1))",
        "transform(slice(cuts, 2, size(cuts)), (stop, n) -> slice(ts, cuts[n] + 2, stop - cuts[n] - 1))",
    )
    return bind(
        "ts",
        tokens,
        f"if(ts[0] = '{open_bracket}', filter({children}, part -> size(part) > 0), NULL)",
    )


def array_elements(tokens: str) -> str:
    """Return the tokens of each element of a JSON array, or null for any other value."""
    return _split_children(tokens, "[")


def object_members(tokens: str) -> str:
    """Return each member's unescaped key (`name`), raw key (`sent`) and `value` tokens, or null for a non-object."""
    member_struct = f"named_struct('name', {_unescape('m[0]')}, 'sent', m[0], 'value', slice(m, 3, size(m)))"
    return f"transform({_split_children(tokens, '{')}, m -> {member_struct})"


def get_member(members: str, name: str) -> str:
    """Look up a member's value tokens in the output of `object_members`; null if it is missing."""
    return f"get(filter({members}, m -> m.name = {name}), 0).value"


def as_text(tokens: str) -> str:
    """Return strings unescaped, JSON null as null, and other values as compact JSON with full numeric precision."""
    requoted = bind(
        "listed", "to_json(array(plain))", "substr(listed, 2, length(listed) - 2)"
    )
    string_expr = bind("plain", _unescape("t"), f"if(size(ts) = 1, plain, {requoted})")
    without_trailing_zeros = (
        r"regexp_replace(t, r'\A(-?\d++\.\d(?:\d*[1-9])?+)0+\z', '$1')"
    )
    normalized_tokens = f"""transform(ts, t -> if(startswith(t, '"'), {string_expr}, {without_trailing_zeros}))"""
    return bind(
        "ts", tokens, f"if(ts[0] = 'null', NULL, array_join({normalized_tokens}, ''))"
    )


def with_members(members: str, **json_texts: str) -> str:
    """Serialize an object with the given members set and the other `members` unchanged. SQL null counts as absent."""
    names = ", ".join(f"'{name}'" for name in json_texts)
    unchanged = f"transform(filter({members}, m -> m.name NOT IN ({names})), m -> concat_ws('', m.sent, ':', m.value))"
    overrides = ", ".join(
        f"""concat('"{name}":', {text})""" for name, text in json_texts.items()
    )
    return f"concat('{{', concat_ws(',', {unchanged}, {overrides}), '}}')"

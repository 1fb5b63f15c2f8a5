r"""Chat template for rendering and parsing conversations. Each turn is rendered as

    ### role: text</turn>

followed by a newline. Control sequences in roles and texts are escaped with a backslash, as in `#\#\#`, `<\/turn>`
and `<\|endoftext|>`, and literal backslashes are doubled. This prevents text from opening or closing a turn, or being
encoded as one of the tokenizer's special tokens. Unescaping restores the original text.
"""

import re

TURN_END = "</turn>\n"

_CONTROL_PATTERN = r"[\\#/|](?:(?<=\\)|(?<=##)|(?<=</)(?=turn>)|(?<=<\|))"
_TEXT_ESCAPE_PATTERN = re.compile(_CONTROL_PATTERN)
_ROLE_ESCAPE_PATTERN = re.compile(f"{_CONTROL_PATTERN}|:")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)", re.DOTALL)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    return (
        "### " + _ROLE_ESCAPE_PATTERN.sub(r"\\\g<0>", role) + ": ",
        _TEXT_ESCAPE_PATTERN.sub(r"\\\g<0>", text),
        TURN_END,
    )


def unescape(escaped: str) -> str:
    """Unescape a single text or a concatenation of escaped texts."""
    return _UNESCAPE_PATTERN.sub(r"\1", escaped)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into (role, text) pairs."""
    *turns, trailing_text = formatted.split(TURN_END)
    matches = [_TURN_PATTERN.fullmatch(turn) for turn in turns]
    if trailing_text or not all(matches):
        raise ValueError(f"not a sequence of whole turns: {formatted[:200]!r}")
    return [(unescape(match[1]), unescape(match[2])) for match in matches]

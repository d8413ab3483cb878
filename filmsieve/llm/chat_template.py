"""Chat template that wraps turns in markers and escapes their text to prevent marker injection.

``<s>[INST]Hello[/INST][ANSWER]Hi</s>`` is a user turn and its reply. In a turn's text, backslashes
are doubled, and one is inserted after the first character of each control string, as in ``<\\/s>``.
"""

import re
from collections.abc import Iterable

ASSISTANT = "assistant"
BEGIN = "<s>"

# Opening and closing markers for each standard role.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
# For custom roles, the role name is written between the first two of these markers.
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_TEXT_END = "[/TEXT]"

CONTROL_STRINGS = (BEGIN, *sum(_ROLE_MARKERS.values(), ()), _ROLE, _TEXT, _TEXT_END)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Renders turns. ``reserved`` lists additional strings to escape, such as special tokens."""

    def __init__(self, reserved: Iterable[str] = ()) -> None:
        controls = sorted({*CONTROL_STRINGS, *reserved})
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        self._needs_backslash = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in the text. ``unescape`` reverses this."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def render(
        self, turns: Iterable[tuple[str, str]], add_bos: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns as one string and return it with each text's code point span."""
        parts, spans = [BEGIN * add_bos], []
        position = len(parts[0])
        for role, text in turns:
            prefix, suffix = _ROLE_MARKERS.get(role) or (
                _ROLE + self.escape(role) + _TEXT,
                _TEXT_END,
            )
            body = self.escape(text)
            start = position + len(prefix)
            spans.append((start, start + len(body)))
            parts += prefix, body, suffix
            position = start + len(body) + len(suffix)
        return "".join(parts), spans


def unescape(text: str) -> str:
    """Reverse ``ChatTemplate.escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """Parse text rendered by ``ChatTemplate.render`` back into (role, text) turns."""
    roles = {prefix: role for role, (prefix, _) in _ROLE_MARKERS.items()}
    parts = _CONTROL_PATTERN.split(rendered)
    turns = []
    for control, text in zip(parts[1::2], parts[2::2], strict=True):
        if control == _ROLE:
            roles[_TEXT] = unescape(text)
        elif control in roles:
            turns.append((roles[control], unescape(text)))
    return turns

"""Line buffers that indent and concatenate without rewriting text at every nesting level."""

import unicodedata
from collections import deque
from collections.abc import Iterable


class Lines:
    """A buffer of (indent, text) pairs, with each indent relative to a shared offset."""

    def __init__(self):
        self.has_trailing_space = False
        self._shift = 0
        self._lines: deque[tuple[int, str]] = deque()
        self._widest: list[tuple[int, str]] = []

    def __len__(self) -> int:
        return len(self._lines)

    def extend(self, texts: Iterable[str]) -> None:
        for text in texts:
            self._lines.append(line := (-self._shift, text))
            if text:
                self._widest.append(line)
                self.has_trailing_space |= text[-1].isspace()

    def take(self, count: int) -> list[str]:
        """Pop up to `count` lines from the front and return them indented. Blank lines stay blank."""
        popped = (self._lines.popleft() for _ in range(min(count, len(self))))
        return [text and " " * (indent + self._shift) + text for indent, text in popped]

    def hang(self, marker: str) -> "Lines":
        """Prefix the first line with `marker` and indent the remaining lines by its length."""
        if marker and self._lines:
            (first_line,) = self.take(1)
            self._shift += len(marker)
            self._lines.appendleft((-self._shift, first_line and marker + first_line))
        return self

    def followed_by(self, other: "Lines") -> "Lines":
        """Concatenate by merging the shorter buffer into the longer. Do not reuse either input."""
        target, source = (self, other) if len(self) >= len(other) else (other, self)
        if source:
            offset = source._shift - target._shift
            lines = [(indent + offset, text) for indent, text in source._lines]
            if target is self:
                target._lines.extend(lines)
            else:
                target._lines.extendleft(reversed(lines))
            target._widest += [
                (indent + offset, text) for indent, text in source._widest
            ]
            target.has_trailing_space |= source.has_trailing_space
        return target

    def width(self) -> int:
        """Return the maximum line width, including lines removed by `take`.

        The result is cached, so each line is measured at most once.
        """
        if not self._widest:
            return 0
        max_width = max(indent + text_width(text) for indent, text in self._widest)
        self._widest = [(max_width, "")]
        return max_width + self._shift


def text_width(text: str) -> int:
    """Return the terminal display width: wide characters count as 2, combining characters as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)

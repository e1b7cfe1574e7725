"""Render conversation turns as a single string, and parse that string back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, product
from typing import NamedTuple

# Opening and closing markers for the standard roles.
DEFAULT_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


class TurnSpan(NamedTuple):
    """Offsets into the rendered text: the start and stop of a turn's content, and the end of its closing marker."""

    start: int
    stop: int
    closed: int


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and an escaping scheme that prevents marker injection.

    The ``escape`` character is inserted after the first character of every control string in a text. Matching skips
    existing escape characters, so the same positions match before and after escaping, and removing one escape at each
    restores the original. All other text, including escape characters, is unchanged.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=DEFAULT_MARKERS.copy)
    # Markers for any other role: the first two enclose the role name, and the third closes the turn.
    other_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    escape: str = "\\"
    # Additional strings to escape, such as a vocabulary's added tokens.
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape must be one character, and control strings at least two other characters"
            )
        if (
            len({self.start, self.other_markers[0], *self._roles})
            < len(self.markers) + 2
        ):
            raise ValueError("each role needs an opening marker of its own")
        for control, marker in product(self.controls, self.marker_strings):
            suffix_overlaps = any(
                marker.startswith(control[i:]) for i in range(1, len(control))
            )
            if suffix_overlaps or (marker != control and marker in control):
                raise ValueError(
                    f"{control!r} could be read where a text meets the marker {marker!r}"
                )

    @property
    def marker_strings(self) -> list[str]:
        return list(
            dict.fromkeys(
                [self.start, *chain(*self.markers.values()), *self.other_markers]
            )
        )

    @property
    def controls(self) -> list[str]:
        return list(dict.fromkeys([*self.marker_strings, *self.reserved]))

    def escaped(self, text: str) -> str:
        return self._unescaped_heads.sub(lambda match: match[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return self._escaped_heads.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Iterable[tuple[str, str]], from_start: bool = True
    ) -> tuple[str, list[TurnSpan]]:
        """Render (role, text) pairs, returning the full text and each turn's span in code points."""
        segments = [self.start if from_start else ""]
        spans = []
        for role, text in turns:
            opener, closer = self.markers.get(role) or self._spelled_out(role)
            start = (spans[-1].closed if spans else len(segments[0])) + len(opener)
            body = self.escaped(text)
            spans.append(
                TurnSpan(start, start + len(body), start + len(body) + len(closer))
            )
            segments += opener, body, closer
        return "".join(segments), spans

    def turns_of(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into (role, text) pairs."""
        segments = self._any_marker.split(rendered)
        marker_text_pairs = zip(segments[1::2], map(self.unescaped, segments[2::2]))
        for marker, text in marker_text_pairs:
            if marker in self._roles:
                yield self._roles[marker], text
                next(marker_text_pairs)
            elif marker == self.other_markers[0]:
                yield text, next(marker_text_pairs)[1]
                next(marker_text_pairs)

    def _spelled_out(self, role: str) -> tuple[str, str]:
        role_prefix, role_suffix, closer = self.other_markers
        return role_prefix + self.escaped(role) + role_suffix, closer

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opener: role for role, (opener, _) in self.markers.items()}

    @cached_property
    def _any_marker(self) -> re.Pattern[str]:
        return re.compile(f"({'|'.join(map(re.escape, self.marker_strings))})")

    @cached_property
    def _unescaped_heads(self) -> re.Pattern[str]:
        return self._heads("")

    @cached_property
    def _escaped_heads(self) -> re.Pattern[str]:
        return self._heads(self.escape)

    def _heads(self, suffix: str) -> re.Pattern[str]:
        """Build a regex for a control string's first character plus ``suffix``, if the rest follows ignoring escapes."""

        def build_pattern(control: str) -> str:
            lookahead = "".join(
                f"{re.escape(self.escape)}*+{re.escape(character)}"
                for character in control[1:]
            )
            return f"{re.escape(control[0] + suffix)}(?={lookahead})"

        return re.compile("|".join(map(build_pattern, self.controls)))

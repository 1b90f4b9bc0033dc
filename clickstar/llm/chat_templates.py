"""Chat templates that define the allowed role transitions and the format of each turn."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product


@dataclass(frozen=True)
class Role:
    """A conversation state, with its turn delimiters and allowed next roles.

    Attributes:
        loss: Whether the turn's text is included in the training loss.
        loss_on_close: Whether `close` is included in the loss, so the model learns when to stop.
    """

    open: str
    close: str
    then: tuple[str, ...]
    loss: bool = False
    loss_on_close: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, with the control strings used to format conversations.

    Attributes:
        begin: The control string that starts a conversation.
        first, last: The roles allowed to start and end a conversation, respectively.
        unknown: The control strings for a turn with an undefined role, placed before the role
            name, before the text and after the text.
        escape: The escape character. In turn text, it is doubled and also inserted after the first
            character of every control string, so content cannot be parsed as a turn boundary.
    """

    begin: str
    roles: Mapping[str, Role]
    first: tuple[str, ...]
    last: tuple[str, ...]
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape: str = "\\"

    def __post_init__(self):
        referenced_roles = {
            *self.first,
            *self.last,
            *(name for r in self.roles.values() for name in r.then),
        }
        if not referenced_roles <= self.roles.keys():
            raise ValueError(
                f"The template lacks the roles {sorted(referenced_roles - self.roles.keys())}"
            )
        open_delimiters = [
            self.begin,
            self.unknown[0],
            *(role.open for role in self.roles.values()),
        ]
        if len(set(open_delimiters)) < len(open_delimiters):
            raise ValueError("Each role needs an opening control string of its own")
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, none of them the escape"
            )
        for left, right in product(self.controls, repeat=2):
            suffixes = (left[start:] for start in range(1, len(left)))
            if (left != right and right in left) or any(
                map(right.startswith, suffixes)
            ):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} can overlap"
                )

    @cached_property
    def controls(self) -> tuple[str, ...]:
        """All distinct control strings in the template."""
        delimiters = (
            delimiter
            for role in self.roles.values()
            for delimiter in (role.open, role.close)
        )
        return tuple(dict.fromkeys((self.begin, *delimiters, *self.unknown)))

    def unescape(self, text: str) -> str:
        """Remove escaping to restore the original text."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding a (role, text) pair for each turn."""
        prefix, *parts = re.split(
            f"({'|'.join(map(re.escape, self.controls))})", formatted_text
        )
        delimiters = tuple(parts[::2])
        texts = [self.unescape(text) for text in parts[1::2]]
        role_by_delimiters = {
            (role.open, role.close): name for name, role in self.roles.items()
        }
        pos, unexpected_text = 0, prefix
        while pos < len(delimiters) and not unexpected_text:
            if delimiters[pos] == self.begin:
                pos += 1
            elif delimiters[pos : pos + 2] in role_by_delimiters:
                yield role_by_delimiters[delimiters[pos : pos + 2]], texts[pos]
                pos += 2
            elif delimiters[pos : pos + 3] == self.unknown:
                yield texts[pos], texts[pos + 1]
                pos += 3
            else:
                raise ValueError(f"{delimiters[pos]!r} opens no complete turn")
            unexpected_text = texts[pos - 1]
        if unexpected_text:
            raise ValueError(f"{unexpected_text[:40]!r} lies outside any turn")


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", then=("user",)),
        "user": Role("[INST]", "[/INST]", then=("assistant",)),
        "assistant": Role("[REPLY]", "</s>", then=("user", "tool"), loss=True),
        "tool": Role("[TOOL]", "[/TOOL]", then=("assistant", "tool")),
    },
    first=("system", "user"),
    last=("assistant",),
)

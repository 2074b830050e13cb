"""Typed content parts and the chat template that flattens a turn's parts into text.

A turn is rendered as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline.
An attachment is rendered as a placeholder such as ``<|image|>``. Every control string begins with
``<|``. In text content, that pair is escaped by inserting a backslash between its characters, and
already escaped pairs get one more. This prevents control string injection and is reversible.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, fields
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
CONTROL_STRING = r"<\|\w+\|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachment placeholders. An unknown size is treated as the minimum."""

    patch_pixels: int = 28
    max_image_tokens: int = 1280
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def typed_part(stored: Mapping | None) -> Part:
    """Convert a stored struct to a typed part.

    A missing or unknown ``type`` falls back to ``Document`` if there is a ``uri``, else ``Text``.
    """
    stored = stored or {}
    part_cls = _PART_TYPES.get(
        stored.get("type"), Document if stored.get("uri") else Text
    )
    return part_cls(*(stored.get(part_field.name) for part_field in fields(part_cls)))


@dataclass
class Flattener:
    """A visitor that renders consecutive turns. All offsets are in code points of ``text``.

    Attributes:
        loss_spans: The ``start`` and ``end`` of each text span whose role is in ``loss_roles``.
        attachments: The ``type``, ``uri``, placeholder ``offset`` and ``tokens`` of each
            attachment, in order.
    """

    costs: TokenCosts = TokenCosts()
    loss_roles: tuple[str, ...] = ("assistant",)
    n_turns: int = 0
    length: int = 0
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _pieces: list[str] = field(default_factory=list)
    _unescaped: list[str] = field(default_factory=list)
    _in_loss: bool = False

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str | None, parts: list[Part]) -> None:
        """Render one turn. A null role is treated as empty."""
        self._in_loss = role in self.loss_roles
        self._write(f"{TURN_START}{quote(role or '', safe=' ')}\n")
        for part in parts:
            part.accept(self)
        self._end_text()
        self._write(TURN_END)
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Adjacent text parts are escaped together, since a control string could span them.
        self._unescaped.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        patch_counts = (
            _count_units(pixels, self.costs.patch_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach(
            "image", part.uri, min(math.prod(patch_counts), self.costs.max_image_tokens)
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            _count_units((part.seconds or 0) * self.costs.tokens_per_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _count_units(part.pages) * self.costs.tokens_per_page
        )

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self._end_text()
        self.attachments.append(
            {"type": part_type, "uri": uri, "offset": self.length, "tokens": n_tokens}
        )
        self._write(f"<|{part_type}|>")

    def _end_text(self) -> None:
        start = self.length
        self._write(escape("".join(self._unescaped)))
        self._unescaped.clear()
        if self._in_loss and self.length > start:
            self.loss_spans.append({"start": start, "end": self.length})

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self.length += len(text)


def escape(text: str) -> str:
    """Escape any sequence that could start a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each formatted turn, leaving placeholders in place."""
    for role, content in _TURN_PATTERN.findall(formatted_text):
        yield unquote(role), unescape(content)


def _count_units(size: float | None, unit_size: int = 1) -> int:
    return math.ceil(size / unit_size) if size and 0 < size < math.inf else 1

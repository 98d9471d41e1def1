"""Which elements of a page its own style sheets hide.

Only what a rule says about showing or hiding is read.  Selectors made of a tag, classes and an
id are understood in full.  Of others (``.open .menu``, ``a:hover``) a rule that hides is passed
over, and one that shows counts wherever its last part fits: in doubt, text is shown.  Rules
within ``@media`` and the like play no part.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile(r"[{}]")
_PART = re.compile(r"([.#]?)(-?[a-zA-Z_][\w-]*)")
_WHOLE = re.compile(r"(?:[a-zA-Z][\w-]*)?(?:[.#]-?[a-zA-Z_][\w-]*)*")
_SHOWS = re.compile(r"(?:^|;)\s*(?:display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.IGNORECASE)
_HIDES = frozenset(("none", "hidden", "collapse"))


def hides(declarations: str) -> tuple[bool, bool] | None:
    """Whether declarations hide an element and are marked important; nothing if they don't say."""
    found = _SHOWS.findall(declarations)
    if not found:
        return None
    return any(value.lower() in _HIDES for value, _ in found), any(important for _, important in found)


@dataclass
class StyleSheets:
    """Rules read so far, kept by one of the names that an element must have to match."""

    rules: dict[str, list[tuple[tuple, frozenset[str], bool]]] = field(default_factory=dict)
    count: int = 0

    def read(self, css: str) -> None:
        """Add the rules of a style sheet."""
        css = _COMMENT.sub(" ", css)
        depth, start, selectors = 0, 0, ""
        for brace in _BRACE.finditer(css):
            text, start = css[start : brace.start()], brace.end()
            if brace[0] == "{":
                selectors = text if depth == 0 else selectors
                depth += 1
                continue
            said = hides(text) if depth == 1 else None
            depth = max(0, depth - 1)
            if said:
                for selector in selectors.rpartition(";")[2].split(","):
                    self._add(selector.strip(), *said)

    def _add(self, selector: str, hidden: bool, important: bool) -> None:
        last = re.split(r"[\s>+~]+", selector)[-1]
        understood = last == selector and _WHOLE.fullmatch(selector)
        names = [kind + (name if kind else name.lower()) for kind, name in _PART.findall(re.split(r"[:\[]", last)[0])]
        if not names or (hidden and not understood):
            return
        self.count += 1
        weight = (important, selector.count("#"), len(re.findall(r"[.\[:]", selector)), len(names), self.count)
        self.rules.setdefault(names[-1], []).append((weight, frozenset(names), hidden))

    def hide(self, tag: str, given: dict[str, str | None]) -> bool:
        """Whether the strongest rule for an element, or its own style, hides it."""
        own = hides(given["style"]) if given.get("style") else None
        if not self.rules or (own and own[1]):
            return bool(own and own[0])
        names = {tag, *("." + name for name in (given.get("class") or "").split()), "#" + (given.get("id") or "")}
        fitting = [rule for name in names for rule in self.rules.get(name, ()) if rule[1] <= names]
        strongest = max(fitting, default=None, key=lambda rule: rule[0])
        if own and not (strongest and strongest[0][0]):
            return own[0]
        return bool(strongest and strongest[2])

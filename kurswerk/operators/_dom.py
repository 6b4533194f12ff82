"""A small, forgiving HTML tree used inside the page-parsing pass.

Web captures are often malformed: unclosed ``p`` and ``b`` elements, stray end
tags, ``</p>`` inside scripts, comments and entities. Spark's ``xpath``
functions reject such markup, so each executor builds this tree with the
standard-library tokenizer and the extraction code queries it.

Tree-building rules (the usual ones for lenient parsers):

* an end tag closes the most recent open element of that name, and is ignored
  when no such element is open;
* void elements (``br``, ``img``, ...) never have children;
* elements still open at the end of input are closed there;
* text inside ``script`` and ``style`` is kept raw and is not element text;
* comments and doctypes are kept for serialisation but are not element text.
"""

from __future__ import annotations

from html import escape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Text:
    __slots__ = ("value", "parent", "kind")

    def __init__(self, value: str, kind: str = "text"):
        self.value = value
        self.parent = None
        # kind: "text", "raw" (script/style content), "comment" or "decl"
        self.kind = kind


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: Element | None = None

    # -- matching -----------------------------------------------------------
    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def has_class(self, token: str) -> bool:
        return token in self.attrs.get("class", "").split()

    def class_is(self, value: str) -> bool:
        return self.attrs.get("class") == value

    # -- traversal ----------------------------------------------------------
    def iter(self):
        """All descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find_all(self, tag: str | None = None, pred=None) -> list[Element]:
        return [
            e
            for e in self.iter()
            if (tag is None or e.tag == tag) and (pred is None or pred(e))
        ]

    def find(self, tag: str | None = None, pred=None) -> Element | None:
        for e in self.iter():
            if (tag is None or e.tag == tag) and (pred is None or pred(e)):
                return e
        return None

    def text(self, sep: str = "") -> str:
        """Descendant text joined by ``sep``; comments, scripts, styles left out."""
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            elif node.kind == "text":
                parts.append(node.value)
        return sep.join(parts)

    def is_inside(self, ancestor: "Element") -> bool:
        """Whether ``ancestor`` is a proper ancestor (detached subtrees are not inside)."""
        node = self.parent
        while node is not None:
            if node is ancestor:
                return True
            node = node.parent
        return False

    def remove(self) -> None:
        if self.parent is not None:
            self.parent.children.remove(self)
            self.parent = None

    # -- serialisation ------------------------------------------------------
    def html(self) -> str:
        out: list[str] = []
        _serialise(self, out)
        return "".join(out)


def _serialise(top, out: list[str]) -> None:
    """Write a subtree; open end tags wait on the stack, so nesting may be of any depth."""
    stack = [top]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
            continue
        _open(node, out)
        if isinstance(node, Element) and node.tag not in VOID_TAGS:
            stack.append(f"</{node.tag}>")
            stack.extend(reversed(node.children))


def _open(node, out: list[str]) -> None:
    if isinstance(node, Text):
        if node.kind == "text":
            out.append(escape(node.value, quote=False))
        elif node.kind == "raw":
            out.append(node.value)
        elif node.kind == "comment":
            out.append(f"<!--{node.value}-->")
        else:
            out.append(f"<!{node.value}>")
        return
    attrs = "".join(
        f' {k}="{escape(v, quote=True)}"' for k, v in node.attrs.items()
    )
    if node.tag in VOID_TAGS:
        out.append(f"<{node.tag}{attrs}/>")
        return
    out.append(f"<{node.tag}{attrs}>")


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack: list[Element] = [self.root]

    def _append(self, node) -> None:
        parent = self.stack[-1]
        node.parent = parent
        parent.children.append(node)

    def handle_starttag(self, tag, attrs):
        values: dict[str, str] = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        el = Element(tag, values)
        self._append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kind = "raw" if self.stack[-1].tag in RAW_TEXT_TAGS else "text"
        self._append(Text(data, kind))

    def handle_comment(self, data):
        self._append(Text(data, "comment"))

    def handle_decl(self, decl):
        self._append(Text(decl, "decl"))

    def unknown_decl(self, data):
        self._append(Text(data, "decl"))


class _TextCollector(HTMLParser):
    """Element text of a document without building the tree.

    Keeps only the names of open elements, with the same rules as the tree
    builder, so the text (and its chunks) equals ``parse(markup).text(sep)``.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.parts: list[str] = []
        self.in_text = False

    def parse_starttag(self, i):
        self.in_text = False
        return super().parse_starttag(i)

    def parse_endtag(self, i):
        self.in_text = False
        return super().parse_endtag(i)

    def handle_comment(self, data):
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        if tag not in VOID_TAGS:
            self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        # the tree builder opens and at once closes the element: no net change
        pass

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if self.open and self.open[-1] in RAW_TEXT_TAGS:
            return
        if self.in_text:  # the tokenizer stopped at a bare "<" or "&", not at a tag
            self.parts[-1] += data
        else:
            self.parts.append(data)
        self.in_text = True


def text_of(markup: str, sep: str = "") -> str:
    """Descendant text of a whole document joined by ``sep``; comments,
    scripts and styles left out. Never raises on bad markup."""
    collector = _TextCollector()
    try:
        collector.feed(markup)
        collector.close()
    except Exception:  # the tokenizer gives up on some garbage; keep what it read
        pass
    return sep.join(collector.parts)


def parse(markup: str) -> Element:
    """Parse a document or fragment into a tree; never raises on bad markup."""
    builder = _Builder()
    try:
        builder.feed(markup)
        builder.close()
    except Exception:  # the tokenizer gives up on some garbage; keep what it built
        pass
    return builder.root

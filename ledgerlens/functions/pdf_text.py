"""Printed text of plainly written PDF files, with the standard library only.

Covers files with a cross-reference table whose text is written as literal
strings in a Latin encoding, as billing systems produce them. Other files, such
as those with embedded font encodings or encryption, need a PDF library.
"""

import re
import sys
import zlib

from pyspark import cloudpickle

_REFERENCE = rb"\s+(\d+)\s+\d+\s+R"
#: A string in round brackets, which may hold a nested pair.
_LITERAL = rb"\((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*\)"
_STRING = re.compile(_LITERAL, re.S)
#: A string, or an array of strings and gaps, and the operator that prints it.
_SHOWN = re.compile(rb"(\[(?:[^\[\]()]|" + _LITERAL + rb")*\]|" + _LITERAL + rb")\s*(?:TJ|Tj|'|\")", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_NAMED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


def _unescaped(match: re.Match) -> bytes:
    code = match[1]
    return bytes([int(code, 8) & 255]) if code[:1].isdigit() and code[:1] < b"8" else _NAMED.get(code, code)


class _Objects:
    """A file's numbered objects, found through its cross-reference table."""

    def __init__(self, data: bytes):
        self.data, self.places = data, {}
        at = int(re.findall(rb"startxref\s+(\d+)", data)[-1])
        table, self.trailer = data[at:].split(b"trailer", 1)
        number = 0
        for line in re.findall(rb"(\d+)\s+(\d+)(?:\s+([nf]))?", table):
            if not line[2]:
                number = int(line[0])
                continue
            if line[2] == b"n":
                self.places[number] = int(line[0])
            number += 1

    def head(self, number: int) -> bytes:
        """An object's text up to its stream or end."""
        at = self.places[number]
        return re.split(rb"\bstream\b|\bendobj\b", self.data[at:at + 65536], maxsplit=1)[0]

    def stream(self, number: int) -> bytes:
        head, at = self.head(number), self.places[number]
        size = re.search(rb"/Length\s+(\d+)(\s+\d+\s+R)?", head)
        length = int(re.search(rb"obj\s+(\d+)", self.head(int(size[1])))[1]) if size[2] else int(size[1])
        start = re.compile(rb"stream\r?\n").search(self.data, at + len(head)).end()
        body = self.data[start:start + length]
        return zlib.decompress(body) if b"FlateDecode" in head else body

    def pages(self, number: int) -> list[int]:
        """Numbers of the pages under a page tree node, in order."""
        kids = re.search(rb"/Kids\s*\[(.*?)\]", self.head(number), re.S)
        if not kids:
            return [number]
        return [page for kid in re.findall(rb"(\d+)\s+\d+\s+R", kids[1]) for page in self.pages(int(kid))]


def printed_pages(content: bytes) -> list[str]:
    """Each page's printed lines in the order they are written, every line
    followed by one line break. Raises an error if the file is not readable."""
    file = _Objects(content)
    root = int(re.search(rb"/Root" + _REFERENCE, file.trailer)[1])
    top = int(re.search(rb"/Pages" + _REFERENCE, file.head(root))[1])
    texts = []
    for page in file.pages(top):
        contents = re.search(rb"/Contents\s*(\[.*?\]|\d+\s+\d+\s+R)", file.head(page), re.S)
        drawn = b"\n".join(file.stream(int(n)) for n in re.findall(rb"(\d+)\s+\d+\s+R", contents[1])) if contents else b""
        lines = (b"".join(_ESCAPE.sub(_unescaped, part[1:-1]) for part in _STRING.findall(shown[1])) for shown in _SHOWN.finditer(drawn))
        texts.append("".join(line.decode("cp1252", "replace") + "\n" for line in lines))
    return texts


# This runs inside Python workers; shipped by value, it needs no installed
# copy of the package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Reading the text of one Word document from its bytes (per-row helper of the extraction job).

Two formats are read, chosen by the bytes and never by the file name:

* a *package* (``.docx``, ECMA-376): a ZIP archive whose ``word/document.xml``
  holds paragraphs ``w:p`` with text runs ``w:t``. Body paragraphs are those
  outside text boxes (``w:txbxContent``); each text box outside an
  ``mc:Fallback`` element is read once (the fallback repeats it).
* a *legacy* binary document (``.doc``): a compound file whose
  ``WordDocument`` stream starts with the FIB. The FIB names the table stream,
  the length of the main text (ccpText) and the location of the piece table
  (Clx); the text is read piece by piece, UTF-16LE or 8-bit Windows-1252.

Anything else (empty bytes, HTML pages, truncated archives) is reported as
such; no error escapes to the caller.
"""

from __future__ import annotations

import codecs
import io
import struct
import xml.etree.ElementTree as ET
import zipfile
from dataclasses import dataclass, field

W_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
MC_NS = "{http://schemas.openxmlformats.org/markup-compatibility/2006}"
W_P = W_NS + "p"
W_T = W_NS + "t"
W_TXBX = W_NS + "txbxContent"
MC_FALLBACK = MC_NS + "Fallback"

CFB_MAGIC = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
PARAGRAPH_END = "\r"

# Compound-file sector markers.
_MAX_REG_SECT = 0xFFFFFFFA
_END_OF_CHAIN = 0xFFFFFFFE
_FREE_SECT = 0xFFFFFFFF


@dataclass
class Extracted:
    """What one document yields: its kind and, when readable, its text parts."""

    kind: str  # empty, package, legacy or other
    body: str | None = None
    text_boxes: list[str] = field(default_factory=list)
    n_paragraphs: int | None = None
    error: str | None = None


# -- packages -------------------------------------------------------------------------------------


def read_package_xml(data: bytes) -> bytes:
    """The bytes of ``word/document.xml`` of a ZIP package; raises when unreadable."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        return zf.read("word/document.xml")


def package_parts(xml: bytes) -> tuple[list[str], list[str]]:
    """Body paragraph texts and text-box texts of a package's main part.

    Streams the XML with ``iterparse`` so large documents are not held as a
    tree. Raises ``ET.ParseError`` when the part is not well-formed.
    """
    body: list[str] = []
    boxes: list[list[str]] = []
    open_boxes: list[int | None] = []  # index into boxes, None for a fallback copy
    box_paragraph: dict[int, list[str]] = {}
    body_paragraph: list[str] | None = None
    fallback_depth = 0

    for event, el in ET.iterparse(io.BytesIO(xml), events=("start", "end")):
        tag = el.tag
        if event == "start":
            if tag == MC_FALLBACK:
                fallback_depth += 1
            elif tag == W_TXBX:
                if fallback_depth == 0:
                    boxes.append([])
                    open_boxes.append(len(boxes) - 1)
                else:
                    open_boxes.append(None)
            elif tag == W_P:
                if not open_boxes:
                    body_paragraph = []
                elif open_boxes[-1] is not None:
                    box_paragraph[open_boxes[-1]] = []
            continue

        if tag == W_T:
            text = el.text or ""
            if not open_boxes:
                if body_paragraph is not None:
                    body_paragraph.append(text)
            elif open_boxes[-1] is not None and open_boxes[-1] in box_paragraph:
                box_paragraph[open_boxes[-1]].append(text)
        elif tag == W_P:
            if not open_boxes:
                body.append("".join(body_paragraph or []))
                body_paragraph = None
                el.clear()
            elif open_boxes[-1] is not None and open_boxes[-1] in box_paragraph:
                boxes[open_boxes[-1]].append("".join(box_paragraph.pop(open_boxes[-1])))
        elif tag == W_TXBX:
            open_boxes.pop()
        elif tag == MC_FALLBACK:
            fallback_depth -= 1

    return body, [PARAGRAPH_END.join(paragraphs) for paragraphs in boxes]


# -- compound files and legacy documents ---------------------------------------------------------


class CompoundFile:
    """Read-only access to the streams of a compound file (the container of legacy documents)."""

    def __init__(self, data: bytes):
        if len(data) < 512 or data[:8] != CFB_MAGIC:
            raise ValueError("not a compound file")
        self.data = data
        major = struct.unpack_from("<H", data, 26)[0]
        self.sector_size = 1 << struct.unpack_from("<H", data, 30)[0]
        self.mini_size = 1 << struct.unpack_from("<H", data, 32)[0]
        if self.sector_size not in (512, 4096) or self.mini_size != 64:
            raise ValueError("bad compound file header")
        n_fat, dir_start = struct.unpack_from("<II", data, 44)
        self.cutoff, mini_fat_start, n_mini_fat, difat_start, n_difat = struct.unpack_from("<IIIII", data, 56)
        self.version = major

        difat = list(struct.unpack_from("<109I", data, 76))
        per_sector = self.sector_size // 4
        sect, seen = difat_start, 0
        while sect <= _MAX_REG_SECT and seen < n_difat:
            block = self._sector(sect)
            entries = struct.unpack_from(f"<{per_sector}I", block)
            difat.extend(entries[:-1])
            sect = entries[-1]
            seen += 1
        fat_sectors = [s for s in difat if s <= _MAX_REG_SECT][:n_fat]
        fat_bytes = b"".join(self._sector(s) for s in fat_sectors)
        self.fat = struct.unpack(f"<{len(fat_bytes) // 4}I", fat_bytes)

        directory = self._chain(dir_start)
        self.entries = []
        for off in range(0, len(directory) - 127, 128):
            name_len = struct.unpack_from("<H", directory, off + 64)[0]
            name = directory[off : off + max(name_len - 2, 0)].decode("utf-16-le", errors="replace")
            kind = directory[off + 66]
            start = struct.unpack_from("<I", directory, off + 116)[0]
            size = struct.unpack_from("<Q", directory, off + 120)[0]
            if self.version == 3:
                size &= 0xFFFFFFFF
            self.entries.append((name, kind, start, size))
        if not self.entries or self.entries[0][1] != 5:
            raise ValueError("compound file without a root entry")
        _, _, root_start, root_size = self.entries[0]
        self._mini_stream = self._chain(root_start)[:root_size] if root_size else b""
        mini_fat_bytes = self._chain(mini_fat_start) if n_mini_fat else b""
        self.mini_fat = struct.unpack(f"<{len(mini_fat_bytes) // 4}I", mini_fat_bytes)

    def _sector(self, n: int) -> bytes:
        off = (n + 1) * self.sector_size
        block = self.data[off : off + self.sector_size]
        if len(block) < self.sector_size:
            raise ValueError("compound file is truncated")
        return block

    def _chain(self, start: int) -> bytes:
        out = []
        sect = start
        limit = len(self.fat)
        while sect <= _MAX_REG_SECT:
            if sect >= limit or len(out) > limit:
                raise ValueError("broken sector chain")
            out.append(self._sector(sect))
            sect = self.fat[sect]
        return b"".join(out)

    def _mini_chain(self, start: int, size: int) -> bytes:
        out = []
        sect = start
        limit = len(self.mini_fat)
        while sect <= _MAX_REG_SECT and len(out) * self.mini_size < size:
            if sect >= limit or len(out) > limit:
                raise ValueError("broken mini sector chain")
            off = sect * self.mini_size
            out.append(self._mini_stream[off : off + self.mini_size])
            sect = self.mini_fat[sect]
        return b"".join(out)

    def stream(self, name: str) -> bytes:
        """The bytes of the stream named ``name``; raises KeyError when absent."""
        for entry_name, kind, start, size in self.entries:
            if kind == 2 and entry_name == name:
                raw = self._mini_chain(start, size) if size < self.cutoff else self._chain(start)
                if len(raw) < size:
                    raise ValueError(f"stream {name} is truncated")
                return raw[:size]
        raise KeyError(name)


def _cp1252(raw: bytes) -> str:
    """Windows-1252 text; the five bytes it leaves undefined keep their own code point."""
    return raw.decode("cp1252", errors="doccorpus-latin1")


def _latin1_fallback(err: UnicodeDecodeError):
    return err.object[err.start : err.end].decode("latin-1"), err.end


codecs.register_error("doccorpus-latin1", _latin1_fallback)


def legacy_text(data: bytes) -> str:
    """Main text of a legacy binary Word document, paragraph marks (CR) kept."""
    cf = CompoundFile(data)
    wd = cf.stream("WordDocument")
    if len(wd) < 426:
        raise ValueError("FIB is truncated")
    flags = struct.unpack_from("<H", wd, 10)[0]
    table = cf.stream("1Table" if flags & 0x0200 else "0Table")
    ccp_text = struct.unpack_from("<i", wd, 76)[0]
    fc_clx, lcb_clx = struct.unpack_from("<II", wd, 418)
    clx = table[fc_clx : fc_clx + lcb_clx]
    if len(clx) < lcb_clx or lcb_clx == 0:
        raise ValueError("piece table is truncated")

    i = 0
    while i < len(clx) and clx[i] == 0x01:  # Prc entries come first
        i += 3 + struct.unpack_from("<h", clx, i + 1)[0]
    if i >= len(clx) or clx[i] != 0x02:
        raise ValueError("piece table not found")
    lcb = struct.unpack_from("<I", clx, i + 1)[0]
    plc = clx[i + 5 : i + 5 + lcb]
    n = (lcb - 4) // 12
    cps = struct.unpack_from(f"<{n + 1}I", plc, 0)
    pieces = []
    remaining = max(ccp_text, 0)
    for k in range(n):
        if remaining <= 0:
            break
        count = min(cps[k + 1] - cps[k], remaining)
        if count <= 0:
            continue
        fc = struct.unpack_from("<I", plc, 4 * (n + 1) + 8 * k + 2)[0]
        if fc & 0x40000000:
            start = (fc & ~0x40000000) // 2
            raw = wd[start : start + count]
            if len(raw) < count:
                raise ValueError("text piece is truncated")
            pieces.append(_cp1252(raw))
        else:
            raw = wd[fc : fc + 2 * count]
            if len(raw) < 2 * count:
                raise ValueError("text piece is truncated")
            pieces.append(raw.decode("utf-16-le", errors="replace"))
        remaining -= count
    return "".join(pieces)


# -- one document ---------------------------------------------------------------------------------


def extract(content: bytes | None) -> Extracted:
    """Kind and text parts of one fetched document; never raises."""
    if content is None or len(content) == 0:
        return Extracted("empty")
    data = bytes(content)
    if data[:8] == CFB_MAGIC:
        try:
            text = legacy_text(data)
        except Exception as exc:  # any failure means the document cannot be opened
            return Extracted("other", error=f"{type(exc).__name__}: {exc}")
        return Extracted("legacy", body=text, n_paragraphs=text.count(PARAGRAPH_END))
    try:
        xml = read_package_xml(data)
        paragraphs, boxes = package_parts(xml)
    except Exception as exc:  # not a readable package either
        return Extracted("other", error=f"{type(exc).__name__}: {exc}")
    return Extracted(
        "package",
        body="".join(p + PARAGRAPH_END for p in paragraphs),
        text_boxes=boxes,
        n_paragraphs=len(paragraphs),
    )

"""Builders of small Word files for the extraction tests.

``package`` writes a ``.docx`` archive from body paragraphs and text boxes
(each box also repeated in an ``mc:Fallback`` copy, as word processors do).
``legacy`` writes a compound file holding a ``WordDocument`` stream with a
minimal FIB and a ``1Table`` (or ``0Table``) stream with the piece table, from
a list of text pieces each stored as UTF-16LE or 8-bit Windows-1252.
"""

from __future__ import annotations

import io
import struct
import zipfile
from xml.sax.saxutils import escape

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
MC = "http://schemas.openxmlformats.org/markup-compatibility/2006"
WPS = "http://schemas.microsoft.com/office/word/2010/wordprocessingShape"
V = "urn:schemas-microsoft-com:vml"


def _runs(text: str, split: int = 3) -> str:
    """A paragraph's text as several runs, cut every ``split`` characters (mid-word)."""
    parts = [text[i : i + split] for i in range(0, len(text), split)] or [""]
    return "".join(f'<w:r><w:t xml:space="preserve">{escape(p)}</w:t></w:r>' for p in parts)


def _box(paragraphs: list[str]) -> str:
    inner = "".join(f"<w:p>{_runs(p)}</w:p>" for p in paragraphs)
    return (
        "<w:r><mc:AlternateContent>"
        f"<mc:Choice Requires=\"wps\"><w:drawing><wps:txbx><w:txbxContent>{inner}</w:txbxContent></wps:txbx></w:drawing></mc:Choice>"
        f"<mc:Fallback><w:pict><v:textbox><w:txbxContent>{inner}</w:txbxContent></v:textbox></w:pict></mc:Fallback>"
        "</mc:AlternateContent></w:r>"
    )


def package(paragraphs: list[str], boxes: list[list[str]] | None = None) -> bytes:
    """A .docx archive; the text boxes are anchored in the first paragraph."""
    boxes = boxes or []
    body = []
    for i, p in enumerate(paragraphs):
        anchored = "".join(_box(b) for b in boxes) if i == 0 else ""
        body.append(f"<w:p>{_runs(p)}{anchored}</w:p>")
    xml = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<w:document xmlns:w="{W}" xmlns:mc="{MC}" xmlns:wps="{WPS}" xmlns:v="{V}">'
        f"<w:body>{''.join(body)}<w:sectPr/></w:body></w:document>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types/>')
        zf.writestr("word/document.xml", xml.encode("utf-8"))
    return buf.getvalue()


# -- compound files -------------------------------------------------------------------------------

_SECTOR = 512
_MINI = 64
_CUTOFF = 4096
_END = 0xFFFFFFFE
_FREE = 0xFFFFFFFF
_FATSECT = 0xFFFFFFFD


def _pad(data: bytes, size: int) -> bytes:
    return data + b"\0" * ((-len(data)) % size)


def compound_file(streams: dict[str, bytes]) -> bytes:
    """A version-3 compound file with the given streams (small ones in the mini stream)."""
    sectors: list[bytes] = []
    fat: list[int] = []

    def add_chain(data: bytes) -> int:
        if not data:
            return _END
        chunks = [data[i : i + _SECTOR] for i in range(0, len(data), _SECTOR)]
        start = len(sectors)
        for k, c in enumerate(chunks):
            sectors.append(_pad(c, _SECTOR))
            fat.append(start + k + 1 if k < len(chunks) - 1 else _END)
        return start

    entries = []  # (name, type, start, size)
    mini_data = b""
    mini_fat: list[int] = []
    for name, data in streams.items():
        if len(data) >= _CUTOFF:
            entries.append((name, 2, add_chain(data), len(data)))
        else:
            first = len(mini_data) // _MINI
            n = max(1, -(-len(data) // _MINI))
            mini_data += _pad(data, _MINI) if data else b"\0" * _MINI
            mini_fat.extend(first + k + 1 if k < n - 1 else _END for k in range(n))
            entries.append((name, 2, first, len(data)))
    mini_start = add_chain(mini_data)
    mini_fat_start = add_chain(struct.pack(f"<{len(mini_fat)}I", *mini_fat)) if mini_fat else _END
    n_mini_fat = -(-len(mini_fat) * 4 // _SECTOR) if mini_fat else 0

    def dir_entry(name, kind, start, size, child=_FREE, right=_FREE):
        raw = name.encode("utf-16-le") + b"\0\0"
        return (
            _pad(raw, 64)[:64]
            + struct.pack("<HBB", len(raw), kind, 1)
            + struct.pack("<III", _FREE, right, child)
            + b"\0" * 16
            + b"\0" * 4
            + b"\0" * 16
            + struct.pack("<IQ", start, size)
        )

    directory = dir_entry("Root Entry", 5, mini_start, len(mini_data), child=1)
    for i, (name, kind, start, size) in enumerate(entries):
        right = i + 2 if i + 1 < len(entries) else _FREE
        directory += dir_entry(name, kind, start, size, right=right)
    dir_start = add_chain(_pad(directory, _SECTOR))

    # FAT sectors cover every sector, themselves included.
    n_fat = 1
    while (len(sectors) + n_fat) > n_fat * (_SECTOR // 4):
        n_fat += 1
    fat_start = len(sectors)
    fat.extend([_FATSECT] * n_fat)
    fat.extend([_FREE] * (n_fat * (_SECTOR // 4) - len(fat)))
    fat_bytes = struct.pack(f"<{len(fat)}I", *fat)
    for k in range(n_fat):
        sectors.append(fat_bytes[k * _SECTOR : (k + 1) * _SECTOR])

    difat = [fat_start + k for k in range(n_fat)] + [_FREE] * (109 - n_fat)
    header = (
        b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
        + b"\0" * 16
        + struct.pack("<HHHHH", 0x3E, 3, 0xFFFE, 9, 6)
        + b"\0" * 6
        + struct.pack("<IIII", 0, n_fat, dir_start, 0)
        + struct.pack("<IIIII", _CUTOFF, mini_fat_start, n_mini_fat, _END, 0)
        + struct.pack("<109I", *difat)
    )
    return header + b"".join(sectors)


def legacy(pieces: list[tuple[str, bool]], ccp_text: int | None = None, table: str = "1Table", grpprl: bytes = b"") -> bytes:
    """A legacy document whose text is ``pieces`` of (text, compressed)."""
    text_start = 1536
    body = b""
    cps = [0]
    fcs = []
    for text, compressed in pieces:
        offset = text_start + len(body)
        if compressed:
            raw = text.encode("cp1252")
            fcs.append((offset * 2) | 0x40000000)
        else:
            raw = text.encode("utf-16-le")
            fcs.append(offset)
        body += raw
        cps.append(cps[-1] + len(text))
    plc = struct.pack(f"<{len(cps)}I", *cps) + b"".join(struct.pack("<HIH", 0, fc, 0) for fc in fcs)
    clx = (b"\x01" + struct.pack("<h", len(grpprl)) + grpprl if grpprl else b"") + b"\x02" + struct.pack("<I", len(plc)) + plc
    table_stream = b"\0" * 16 + clx
    fib = bytearray(text_start)
    struct.pack_into("<H", fib, 0, 0xA5EC)
    struct.pack_into("<H", fib, 10, 0x0200 if table == "1Table" else 0)
    struct.pack_into("<i", fib, 76, cps[-1] if ccp_text is None else ccp_text)
    struct.pack_into("<II", fib, 418, 16, len(clx))
    word = bytes(fib) + body
    word = _pad(word, _SECTOR) if len(word) >= _CUTOFF else word
    return compound_file({"WordDocument": word + b"\0" * max(0, _CUTOFF - len(word)), table: table_stream})

"""Jobs that keep a stored table up to date, run twice on one target, and the
rows that ingestion reads from documents."""

import os
import re
import zlib

import pytest

from ledgerlens.functions.pdf_text import printed_pages
from ledgerlens.plans import analytics


def pdf(*pages, packed=False):
    """A small PDF file made up for the test; each page is its drawing commands."""
    kids = " ".join(f"{4 + 2 * i} 0 R" for i in range(len(pages)))
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", f"<< /Type /Pages /Kids [{kids}] /Count {len(pages)} >>".encode(), b"<< >>"]
    for i, page in enumerate(pages):
        data = zlib.compress(page) if packed else page
        objects += [f"<< /Type /Page /Parent 2 0 R /Contents {5 + 2 * i} 0 R >>".encode(),
                    b"<< /Length %d %s>>\nstream\n%s\nendstream" % (len(data), b"/Filter /FlateDecode " if packed else b"", data)]
    out, places = b"%PDF-1.4\n", []
    for number, body in enumerate(objects, 1):
        places.append(len(out))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    table = b"".join(b"%010d 00000 n \n" % p for p in places)
    return out + b"xref\n0 %d\n0000000000 65535 f \n%strailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (len(places) + 1, table, len(out))


@pytest.mark.parametrize("packed", [False, True])
def test_printed_pages(packed):
    first = rb"BT /F1 9 Tf (Customer Name: Zo\353 \(new\)) Tj 0 -12 Td (City (old\\)) Tj [(Pl) -20 (an: Gold)] TJ ET"
    assert printed_pages(pdf(first, b"", b"(GST 1.00) Tj", packed=packed)) == [
        "Customer Name: Zoë (new)\nCity (old\\)\nPlan: Gold\n", "", "GST 1.00\n"]

"""Sample remittance advices and file builders. All names, numbers and addresses are synthetic."""

import io
import zipfile
import zlib

PRINTED_MAIL = """\
--- PAGE 1 ---
5/27/26, 7:57 PM Webmail - Remittance Advice - ACME LIVING LTD(9ZZ9Z) Payment# 100200300
'Payables' via Receivables <vendors@acme.example>
Reply-To: noreply@sample.example
Sample Retail Limited issued this transfer.
Payment made to: ACME LIVING LTD(9ZZ9Z)
Payment number: 100200300
Payment date: 24-MAY-2026
Payment currency: INR
Payment amount: 1,160.00
Invoice Number: Invoice description Amount Paid
09-MAY-
9001 Co-op-1111-9001 *(98.50) 0.00
2026
AC/1- 07-APR-
Tax withheld (1.50) 0.00
TDS-W1 2026
11-APR-
https://mail.acme.example/print 1/2

--- PAGE 2 ---
5/27/26, 7:57 PM Webmail - Remittance Advice - ACME LIVING LTD(9ZZ9Z) Payment# 100200300
AC/1 Order 7F 1,202.50 0.00
2026
ACME-
14-MAY- RTV ACME-2001-
2001- (2.50) 0.00
2026 XY1
XY1
12-APR-
AC/2 Order 8A 70.00 5.00
2026
13-APR-
RC7 Earlier payment (10.00) 0.00
2026
https://mail.acme.example/print 2/2
"""
PRINTED_MAIL_ENTRIES = [
    (1, "BDPO", -98.5, "9001", None),
    (2, "TDS", -1.5, "AC/1-TDS-W1", None),
    (3, "Invoice", 1202.5, None, "AC/1"),
    (4, "Debit note", -2.5, "ACME-2001-XY1", None),
    (5, "Invoice", 70.0, None, "AC/2"),
    (6, "BDPO", 1160.0, "100200300", None),
    (7, "Bank receipt", -10.0, "RC7", None),
]

PIPED_ADVICE = "Advice No. 7\nDoc No | Description | Amount\nB/1 | Order | 10.00\nB/1-TDS-1 | Tax | 1.00-\nTotal: 9.00"

LETTER_ADVICE = """\
PA No. 8
For Invoice No C/1 (Order (urgent)), Amount: Rs. 1,202.50;
For note C/1-TDS-2 (Tax), paid ₹1.20- only.
For INV-C/2 (Order), figure to follow.
Total: ₹1,201.30
"""


def build_pdf(
    *pages, trailer=b"", character_map=None, font=b"", form=b"", replaced=None
):
    """Build a PDF from drawing commands for its pages and form XObject X1. Pages are stored in reverse order."""
    if character_map:
        font += b"/Subtype /Type0 /Encoding /Identity-H /ToUnicode 4 0 R"
    font = font or b"/Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding"
    text_template = b"BT /F1 9 Tf 12 TL 20 800 Td %b ET"
    page_refs = b" ".join(b"%d 0 R" % (100 - index) for index in range(len(pages)))
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%b] /Resources 5 0 R >>" % page_refs,
        3: b"<< /Type /Font %b >>" % font,
        4: b"<< >>\nstream\n%b\nendstream" % (character_map or b""),
        5: b"<</Font<</F1 3 0 R>>/XObject<</X1 6 0 R>>>>",
        6: b"<< /Subtype /Form >>\nstream\n%b\nendstream" % (text_template % form),
    }
    for index, commands in enumerate(pages):
        content_stream = zlib.compress(text_template % commands)
        objects[100 - index] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            200 - index
        )
        objects[200 - index] = (
            b"<< /Filter /FlateDecode >>\nstream\n%b\nendstream" % content_stream
        )
    objects |= replaced or {}
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % numbered_object
        for numbered_object in sorted(objects.items())
    )
    return b"%%PDF-1.4\n%btrailer\n<< /Root 1 0 R %b >>\n%%%%EOF" % (body, trailer)


def build_text_pdf(text):
    """Build a single-page PDF from text, which must not contain backslashes."""
    return build_pdf(
        b" T* ".join(b"(%b) Tj" % line for line in text.encode("cp1252").splitlines())
    )


def build_workbook_from_xml(sheets, shared_strings=(), uses_1904=False):
    """Build an XLSX workbook from each sheet's row XML. Style 1 formats amounts; styles 2 and 3 format dates."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    tabs = "".join(f'<sheet r:id="id{index}"/>' for index in range(len(sheets)))
    rels = "".join(
        f'<Relationship Id="id{index}" Target="/xl/{9 - index}.xml"/>'
        for index in range(len(sheets))
    )
    strings_xml = "".join(
        f"<si><r><t>{text[:1]}</t></r><r><t>{text[1:]}</t></r></si>"
        for text in shared_strings
    )
    formats = r'<numFmt numFmtId="164" formatCode="0.00;[Red]\(0.00\)"/><numFmt numFmtId="165" formatCode="dd\-mmm"/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 164, 165, 14))
    settings = f'<workbookPr date1904="{int(uses_1904)}"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {main_ns} {rel_ns}>{settings}<sheets>{tabs}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr("xl/sharedStrings.xml", f"<sst {main_ns}>{strings_xml}</sst>")
        archive.writestr(
            "xl/styles.xml",
            f"<all><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></all>",
        )
        for index, rows in enumerate(sheets):
            archive.writestr(
                f"xl/{9 - index}.xml",
                f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def build_workbook(*sheets):
    """Build an XLSX workbook as spreadsheet applications do, using shared strings and omitting empty cells."""
    shared_strings = sorted(
        {
            cell
            for rows in sheets
            for row in rows
            for cell in row
            if isinstance(cell, str)
        }
    )

    def row_to_xml(row_no, row):
        cells = (
            (
                f'<c r="{column}{row_no}" t="s"><v>{shared_strings.index(cell)}</v></c>'
                if isinstance(cell, str)
                else f'<c r="{column}{row_no}"><v>{cell}</v></c>'
            )
            for column, cell in zip("ABCDEFGH", row, strict=False)
            if cell is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return build_workbook_from_xml(
        [
            "".join(row_to_xml(*numbered_row) for numbered_row in enumerate(rows, 1))
            for rows in sheets
        ],
        shared_strings,
    )

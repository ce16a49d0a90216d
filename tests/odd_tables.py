"""Generate tables of edge-case rows, sampled from small value pools so that collisions are frequent.

All names, addresses, model responses and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from remitmill.schemas import HEADINGS, TABLES

BLANKS = [None, "", " ", "\t\r\n"]
AMOUNTS = [
    *BLANKS,
    *"1,234.50 (1,234.50) *(1.50) -1.50 1.50- 5. .5 1-2 1.2.3".split(),
    *"0 0.00 -0 1.005 1.004 2.675 7 7.00 . - n/a ١٢ 1e3".split(),
    *["INR 3,500.00", "Rs. 5.00", " 7 ", "9" * 17, "0" * 45 + "3", "1." + "9" * 45],
]
NUMBERS = [
    *BLANKS,
    *"A/1 A/2 a/1 A/1-TDS-9 A/2-tds-1 -TDS-1 A/1-TDS-1-TDS-2 COOP7 1 2 10 é😀".split(),
    " A/1 ",
]
DESCRIPTIONS = [
    *BLANKS,
    "Order",
    "Scoop set",
    "Co-Op fund",
    "RTV slip",
    "Damaged",
    "Payment desk",
    "MARKETING",
    "Café",
]
TYPES = [
    None,
    "",
    "invoice",
    "Other",
    "TDS",
    "TDS",
    "BDPO",
    "Debit note",
    "Bank receipt",
    *["Invoice"] * 5,
]
NAMES = [
    *BLANKS,
    *"Acme ACME Acmé Acne Amce A #1 \\N null".split(),
    " acme  ltd ",
    "Acme Ltd",
    'A "B", C',
    "x\\",
    '"',
]
NAMES += ["two\nlines", "cr\r\nlf", "lone\rcr", "😀 Stores", "\ufeffmark", "a\u2028b"]
DATES = [
    *BLANKS,
    *"24-MAY-2026 24/may/2026 24/05-2026 01-01-2026 29-02-2024 29-02-2026 31-APR-2026 00-01-2026 01-13-2026".split(),
    *[
        "1-5-2026",
        "24-MAI-2026",
        "24-MAY-26",
        "24-05-2026\n",
        " 24-05-2026",
        "10-10-1582",
        "08-03-2026",
    ],
]
SERIALS = [*BLANKS, *"0 1 2 3 03 5 10 x 1234567890".split(), " 4\n"]
HEADING_VALUES = {
    **dict.fromkeys(
        [
            "Invoice Number",
            "DOC NO",
            "Doc No",
            "Document",
            "Ref No",
            "Voucher",
            " Doc No",
        ],
        NUMBERS,
    ),
    **dict.fromkeys(
        ["Invoice description", "description", "Type of Document"], DESCRIPTIONS
    ),
    **dict.fromkeys(
        ["Amount Paid", "AMOUNT", "Net Amount", "Balance", "Amount\n"], AMOUNTS
    ),
    **dict.fromkeys(["Sr No.", "Sr.No", "S.NO", "#", "Line"], SERIALS),
}
TEXT_PIECES = [
    *["", " \t", "--- PAGE 1 ---", "--- PAGE 007 ---", " --- PAGE 2 ---"],
    *["--- PAGE 1234567890 ---", "\n--- PAGE 3 ---"],
    *[
        "Page 1 of 2",
        "page 2/2",
        "1/2/26, 6:07 AM Webmail",
        "https://mail.one.example/print 1/2",
        "CONFIDENTIAL",
    ],
    *[
        "Remittance Advice - 😀 LTD Payment#",
        "77",
        "PA No. 5",
        "advice number: 6",
        "Payment date: 24-may-2026",
    ],
    *[
        "Date: 24/05/2026",
        "Date:",
        "Currency: inr",
        "Amount (USD)",
        "Customer Name:",
        "client name: \tCafé\u2028Ltd",
    ],
    *[
        "Payee: Acme",
        "Paid to:",
        "Payment made to: A: B",
        "REPLY-TO: r@one.example",
        "UTR: U1",
        "Payment No.: 9",
    ],
    *[
        "From: nobody",
        "from: <a@one.example> <b@one.example>",
        "X via Y <c@one.example>",
        "To: <d@one.example>",
    ],
    *["Acme  issued it, Bee issued none", " issued today", "Nobody issued "],
    *["Total: (9.00)", "Net Amount: Rs. 1,000.505"],
    *[
        "Payment amount: 12",
        "total: 0",
        "Invoice Number: Invoice description Amount Paid",
        "Email Footer",
    ],
    *[
        "07-APR-\nA/1 Order 7F 1,202.50 0.00\n2026",
        "07-APR-\nA/2 *(1.50) 3.00\n2026",
        "07-APR-",
        "2026",
        "26",
    ],
    "A/1- 07-APR-\nTax withheld (1.50) 0.00\n--- PAGE 2 ---\nTDS-$1 2026",
    *["x 1.00 2.00", "07-apr-\nx 1.00 2.00\n2026"],
    *[
        "14-MAY- RTV A-\n31- (2.50 0.00\n2026 X\\1",
        "07-APR-\nx\ry 99999999999999999.00 0.00\n2026",
    ],
    *["Doc No | Description | Amount", "|Amount|amount| Ref No |", "|"],
    *["A/1 | Return | 5.00- | more", "1|", "| |7|A/1-TDS-2"],
    *[
        "Invoice Number: A/3",
        "Invoice Number:\tA\t4",
        "Invoice Number:",
        "invoice number: A/5",
        "  Description: Coop",
    ],
    *[
        "Description:",
        "Amount Paid: -2.345",
        "Amount Paid: soon",
        "Amount Remaining: 1,0",
    ],
    *[
        "For Invoice No A/6 (😀), Amount: Rs. 1,202.50;",
        "INV-7 inv 8 paid $ 3.",
        "involved, total ,",
        "😀" * 190,
    ],
]
SCALARS = [None, True, 7, -12.5, 100.0, "text", "", "😀\n", [], [1], {}, {"a": None}]
BROKEN_JSON = [
    None,
    "",
    " ",
    "Sorry.",
    "null",
    "7",
    '"done"',
    "[1,]",
    "[NaN]",
    "{'a': 1}",
    "[01]",
    '["a\tb"]',
    "1,2",
]


class EdgeCaseTableGenerator:
    """Generate random edge-case rows, with one method per stored table."""

    def __init__(self, seed, documents=60):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.doc_ids = [-5, 0, 2**62, *range(1, documents - 2)]

    def all(self):
        return {
            name: self._with_copies(getattr(self, name)(), table.key)
            for name, table in TABLES.items()
        }

    def pdf_files(self):
        return [(1, "a.pdf", None, self._moment())]

    def workbook_files(self):
        return [(1, "a.xlsx", b"", self._moment())]

    def _with_copies(self, rows, key_cols):
        rows += self._some(rows, 0.2) if len(key_cols) > 1 else []
        return self.random.sample(rows, len(rows))

    def _some(self, values, fraction):
        return [value for value in values if self.random.random() < fraction]

    def _several(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def _mostly(self, value):
        return value if self.random.random() < 0.9 else None

    def _moment(self):
        """Return a random timestamp near a month boundary or the daylight saving time gap."""
        start = self.pick(
            [
                datetime(2026, 2, 28, 23, 59, 59, 999999),
                *[datetime(2026, 3, 8, 1, 58)] * 3,
            ]
        )
        return start + timedelta(
            microseconds=self.pick([0, 0, 1, 300_000_000, 300_000_001, 3_720_000_000])
        )

    def _text(self):
        text = self.pick(["\n", "\n", "\r\n"]).join(
            self._several(lambda: self.pick(TEXT_PIECES), 25)
        )
        return self._mostly(text + self.pick(["", "\n", "\n\n", "\n\n\n"]))

    def _entry(self):
        headings = self.random.sample(list(HEADING_VALUES), self.random.randint(0, 9))
        return self._mostly(
            {heading: self.pick(HEADING_VALUES[heading]) for heading in headings}
        )

    def _item(self, extra=()):
        pools = [
            ["7", "7", "7", "", None],
            NAMES,
            NAMES,
            NAMES,
            NAMES,
            TYPES,
            AMOUNTS,
            NUMBERS,
            NUMBERS,
        ]
        cells = [
            (heading, self.pick([*pool, *extra]))
            for heading, pool in zip(HEADINGS.values(), pools, strict=True)
        ]
        cells = self._some(cells, 0.9) + self._some(
            [("sr no.", self.pick("123")), ("INVOICE NUMBER", "2")], 0.2
        )
        return self._mostly(dict(self.random.sample(cells, len(cells))))

    def _content(self, value):
        text = json.dumps(
            value, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        fenced = [
            f"```json\n{text}\n```",
            f"So: ```json{text}",
            f"```\n{text}```",
            f"```json x``` ```json{text}```",
        ]
        mutated = [f" \n{text}\t", f"{text} ok", f"{text}]", text[:-1]]
        return self.pick([*[text] * 20, *mutated, *fenced, self.pick(BROKEN_JSON)])

    def advice_files(self):
        extensions = [*[".pdf"] * 9, ".PDF", ".pdf.tmp"]
        return [
            {
                "doc_id": doc_id,
                "path": f"in/{self.random.randrange(40)}{self.pick(extensions)}",
                "received_at": self._moment(),
                "page_count": self.pick([None, 0, 1, 1, 2, 2, 3]),
                "read_error": self.pick([*[None] * 12, "corrupt", ""]),
            }
            for doc_id in self._some(self.doc_ids, 0.9)
        ]

    def advice_pages(self):
        return [
            (
                doc_id,
                page_no,
                self.pick([self._text(), self._text(), self.pick(BLANKS)]),
                self._moment(),
            )
            for doc_id in self._some(self.doc_ids, 0.9)
            for page_no in self._some([0, 1, 2, 3, 10], 0.7)
        ]

    def advice_texts(self):
        texts = [self._text() for _ in range(3 * len(self.doc_ids))]
        prefixes = ["", "--- PAGE 9 ---\n", "Page 3 of 4\n "]
        texts += [self.pick(prefixes) + (text or "") for text in self._some(texts, 0.1)]
        texts += [
            "é😀\n" * self.pick([50, 5300, 6000])
            + (self._text() or "") * self.pick([1, 60])
            for _ in range(8)
        ]
        texts += ["x" * 16_000, "x" * 15_997 + "iTEM"]
        return [(doc_id, self._moment(), text) for doc_id, text in enumerate(texts)]

    def sheet_rows(self):
        pools = HEADING_VALUES | dict.fromkeys(
            ["Advice No", " payee ", "Payee", "CUSTOMER NAME", None, ""], NAMES
        )
        rows = []
        for doc_id in self.doc_ids:
            headings = self._several(lambda: self.pick(list(pools)), 9)
            rows.append((doc_id, self.pick([-1, 1, 2]), self._mostly(headings)))
            for row_no in self._some([3, 4, 5, 10, 11], 0.7):
                cells = [self.pick(pools[heading]) for heading in [*headings, None]]
                rows.append(
                    (
                        doc_id,
                        row_no,
                        self._mostly(cells[: self.pick([0, 1, 3, 9, 10, 10])]),
                    )
                )
        return rows

    def extraction_replies(self):
        def make_payload():
            entries = self._several(
                lambda: self.pick(
                    [self._entry(), {"a.b": self.pick(SCALARS), "": 1}, 7]
                ),
                13,
            )
            valid = {
                "global_metadata": self.pick([{}, {"é": 1, "b": None, "B": 2}]),
                "financial_entries": entries,
            }
            mutated = valid | {self.pick(list(valid)): self.pick(SCALARS)}
            return self.pick(
                [
                    *[valid] * 8,
                    entries,
                    mutated,
                    {"financial_entries": entries},
                    {"Global_metadata": {}},
                ]
            )

        return [
            (
                doc_id,
                try_no,
                self.pick(["one", "One", ""]),
                self._moment(),
                self._content(make_payload()),
            )
            for doc_id in self.doc_ids
            for try_no in self._some([0, 1, 2, 3], 0.85)
        ]

    def batch_replies(self):
        def make_payload():
            items = self._several(
                lambda: self.pick(
                    [self._item(SCALARS), self._item(), self.pick(SCALARS)]
                ),
                4,
            )
            wrapped = {
                self.pick(
                    ["items", "data", "Items", "rows", "normalized_entries"]
                ): items
            }
            return self.pick(
                [
                    items,
                    items,
                    wrapped,
                    wrapped | {"result": self.pick(SCALARS)},
                    self._item(),
                ]
            )

        return [
            (
                doc_id,
                try_no,
                batch_no,
                attempt,
                self.pick([0, 2, 3, 3, 5]),
                self._moment(),
                self._content(make_payload()),
            )
            for doc_id in self.doc_ids
            for try_no in self._some([0, 1, 2, 3], 0.6)
            for batch_no in self._some([0, 1, 2, 3, 300], 0.7)
            for attempt in self._some([-1, 0, 1, 2, 3], 0.45)
        ]

    def direct_replies(self):
        def make_element():
            fields = [
                "invoice_number",
                "date",
                "invoice_date",
                "description",
                "amount_paid",
                "currency",
            ]
            invoice = {
                field: self.pick(SCALARS + NUMBERS) for field in self._some(fields, 0.6)
            }
            invoice["amount"] = self.pick(SCALARS + AMOUNTS)
            return self.pick([invoice, invoice, invoice, self.pick(SCALARS)])

        def make_response_body():
            rows = self._several(make_element, 4)
            off_schema = {"invoices": self.pick(SCALARS), "z": [], "y": rows, "a": [1]}
            content = self._content(
                self.pick(
                    [
                        {"invoices": rows},
                        {"invoices": rows},
                        off_schema,
                        make_element(),
                        rows,
                    ]
                )
            )
            choices = [
                {
                    "message": {
                        "content": self.pick([*[content] * 9, {"invoices": rows}])
                    }
                }
            ]
            return self._content({"choices": self.pick([*[choices] * 9, []])})

        return [
            (
                call_id,
                self.pick(self.doc_ids),
                self._moment(),
                self.pick([*[200] * 9, 500, None]),
                make_response_body(),
            )
            for call_id in range(4 * len(self.doc_ids))
        ]

    def saved_structures(self):
        def make_structure(doc_id):
            header = {
                field: self.pick(NAMES)
                for field in ("payment_advice_no", "payment_date", "customer_name")
            }
            metadata = {
                **{
                    name: self.pick(NAMES)
                    for name in (
                        "sendor_mail",
                        "vendor_name",
                        "customer_name",
                        "payment_date",
                    )
                },
                **{
                    name: self.pick(NUMBERS[:6])
                    for name in (
                        "payment_advice_number",
                        "payment_utr",
                        "payment_number",
                    )
                },
                "payment_amount": self.pick(AMOUNTS),
                "total_row_count": self.pick([None, 0, 3]),
            }
            entries = self._several(self._entry, 12)
            labels = self._several(lambda: self.pick(TYPES), 12)
            return (
                doc_id,
                self._moment(),
                *map(self._mostly, (header, metadata, entries, labels)),
            )

        return [make_structure(doc_id) for doc_id in self._some(self.doc_ids, 0.9)]

    def saved_items(self):
        return [
            (doc_id, item_no, self._item())
            for doc_id in self.doc_ids
            for item_no in range(1, self.pick([1, 2, 2, 3, 4, 8, 14]))
        ]

    def settled_entries(self):
        amounts = [
            None,
            *map(Decimal, ["0", "5", "5", "5", "-5", "0.01", "9999999999999999.99"]),
        ]
        rows = []
        for doc_id in self.doc_ids:
            advice, vendor, customer = (
                self.pick(pool) for pool in (["7", "8", "", None], NAMES, NAMES[:7])
            )
            default_date = self.pick(DATES)
            default_timestamp = self._moment()
            for row_no in self._some(
                [-1, *range(1, 14), 4095, 4096, 70_000, 2**31 - 1],
                self.pick([0.1, 0.9]),
            ):
                parties = (
                    self.pick(NAMES),
                    self.pick(NAMES),
                    vendor,
                    self.pick([customer, self.pick(NAMES)]),
                )
                entry = (
                    self.pick(TYPES),
                    self.pick(amounts),
                    self.pick(NUMBERS),
                    self.pick(NUMBERS[:7]),
                )
                date = self.pick([default_date, self.pick(DATES)])
                currency = self.pick([None, "", "INR", "inr", "é"])
                timestamp = self._mostly(default_timestamp) or self._moment()
                rows.append(
                    (
                        doc_id,
                        row_no,
                        self.pick([advice] * 9 + ["9"]),
                        *parties,
                        *entry,
                        date,
                        currency,
                        timestamp,
                    )
                )
        return rows

    def stage_timings(self):
        seconds = [
            None,
            -1.0,
            float("nan"),
            float("inf"),
            0.0,
            0.0,
            0.0,
            *[0.1, 0.2, 60.0, 60.5, 300.0, 301.0] * 2,
        ]
        return [
            (
                run,
                run // 3,
                f"model {run % 2}",
                stage,
                self._moment(),
                self.pick(seconds),
                self.pick([None, 0, 4]),
            )
            for run in range(2 * len(self.doc_ids))
            for stage in self._some(
                ["pdf_extraction", "table_extraction", "normalize", "Normalize"], 0.9
            )
        ]

    def customer_accounts(self):
        return list(enumerate(self._some(NAMES + NAMES, 0.4)))

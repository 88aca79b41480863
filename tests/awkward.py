"""Small random input tables with many nulls, duplicates, ties and malformed values.

All data is synthetic, and the malformed JSON and CSV content is intentional.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from ownerline.schemas import ANSWER_SCHEMA, PANEL_SCHEMA
from tests.support import response

IDS = [
    "IN*1",
    "IN991",
    "in991",
    "IN991 ",
    "A_B",
    "NA",
    "_x",
    "a/b:c",
    "É%41+",
    "Z\U0001f600",
    "ZＡ",
]
IDS += [f"IN{number}" for number in range(45)]
MODELS = ["gpt-5"] * 6 + ["gpt-5-mini", "gpt-5-nano", "trial-0.3"]
NAMES = [
    "Acme Ltd.",
    "ACME LIMITED",
    "Acme Ltd",
    "Acne Ltd.",
    " Acme Ltd.",
    "Bharat Iron and Wire Co.",
    "Bharat Iron & Wire",
    "Bharat Iron Wires Pvt. Ltd.",
    "Mu\u0308ller GmbH",
    "Müller GmbH",
    "Muller GmbH",
    'The "Big" One, Inc.',
    'Back\\slash \\"x',
    "Two\nLines",
    "Two\r\nLines",
    "Lone\rReturn",
    "टाटा Ltd.",
    "टाटा",
    "Co. Ltd.",
    "N/A",
    "n/a",
    "NA",
    " ",
    "X",
    "Xy",
    "#hash",
    '""',
    "\U0001f600 Toys",
    "Ａ Toys",
    "Long " + "name and " * 300 + "end",
    "IN1",
]
COUNTRIES = ["India"] * 5 + [
    " india ",
    "INDIA",
    "India\t",
    "USA",
    "Japan",
    "Japan",
    "N/A",
    " ",
]
PERIODS = [
    "1995-2000",
    "1998-2015+",
    "1996–1997",
    " 1997 - 0 ",
    "0-1996",
    "0000-0",
    "2001-1996",
    "2001-1996+",
    "since 1998",
    "2001-present",
    "1996-1998 +",
    "1996-1998\n",
    "19960-1998",
    "١٩٩٦-1998",
]
SOURCES = [
    "https://www.a.example/x.",
    "https://a.example/x; http://B.example:80/y?z#w",
    "['https://a.example/xy', 'http://']",
    "see (https://c.example/p)... or HTTPS://d.example",
    "https://www./x https://...",
    "https://www.www.e.example",
    "[]",
]
# 02:00 on this date falls in a daylight saving time gap in the test session's time zone.
START_TIME = datetime(2025, 10, 5, 1)


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values: list, empty_value=""):
        return self.choices([None, empty_value, self.choice(values)], [1, 1, 12])[0]

    def company(self, pool_size: int = len(IDS)):
        return self.maybe(IDS[:pool_size])

    def year(self):
        return self.maybe(
            [1994, 2015, 2016, 2003, *range(1995, 2000), *range(1995, 1998)], None
        )

    def bound(self):
        return self.choice(
            [
                None,
                math.nan,
                0.0,
                1990.0,
                1995.0,
                1996.5,
                1996.2,
                1999.0,
                9999.0,
                -3.7,
                3e10,
                math.inf,
            ]
        )

    def time(self):
        offset = {
            "days": self.choice([0, 0, 0, 7, 8]),
            "minutes": 15 * self.randrange(9),
        }
        return START_TIME + timedelta(**offset, microseconds=self.choice([0, 0, 0, 1]))

    def numbered(self, rows: list[dict], id_column: str = "row_no") -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, self.sample(range(5 * len(rows)), len(rows)))
        ]

    def owner_cell(self, values: list):
        if self.random() < 0.5:
            return self.choice(
                [
                    self.maybe(values),
                    self.maybe(values),
                    '["looks", "listed"]',
                    1996,
                    True,
                    {"a": [1]},
                ]
            )
        return [
            self.choice([self.maybe(values)] * 9 + [2.5, ["x"]])
            for _ in range(self.randrange(4))
        ]

    def answer_text(self) -> str:
        year_values = [
            1995,
            1996,
            1996,
            1997,
            "1996",
            1997.0,
            "1998.0",
            1996.5,
            "c. 1996",
            "true",
            "1d",
            None,
            [1],
            3e10,
        ]
        rows = [
            {
                "year": self.choice(year_values),
                "company_name": self.maybe(NAMES),
                "company_international_name": self.maybe(NAMES),
                "establishment_year": self.choice(year_values),
                "JV": self.choice([0, 1, True, False, "1", "N/A", 1.0, 0.5, None]),
                "sources": self.choice(
                    [self.maybe(SOURCES), self.sample(SOURCES, self.randrange(3))]
                ),
                "parent_company_name_orbis": self.owner_cell(NAMES),
                "parent_company_country": self.owner_cell(COUNTRIES),
                "GUO": self.owner_cell(NAMES),
                "GUO_country": self.owner_cell(COUNTRIES),
                "parent_company_ownership_years": self.owner_cell(PERIODS),
            }
            for _ in range(self.choice([0, 1, 2, 3, 4, 5, 6, 12]))
        ]
        return self.damaged(
            json.dumps(self.laid_out(rows), ensure_ascii=self.random() < 0.5)
        )

    def laid_out(self, rows: list[dict]):
        column = self.choice(list(ANSWER_SCHEMA))
        defect = self.randrange(14)
        layout = self.randrange(3)
        if layout == 0:
            incomplete_rows = [
                {name: cell for name, cell in row.items() if name != column}
                for row in rows
            ]
            return {
                0: incomplete_rows,
                1: incomplete_rows + rows[:1],
                2: rows + [7],
                3: rows + [{"jv": 1}],
            }.get(defect, rows)
        index_labels = self.sample(range(-1, 30), len(rows))
        table = {name: [row[name] for row in rows] for name in ANSWER_SCHEMA}
        if layout == 2:
            table = {
                name: dict(zip(map(str, index_labels), cells))
                for name, cells in table.items()
            }
        overrides = {
            0: {column: 1996},
            1: {column: None},
            2: {column: [1]},
            3: {column: {"40": 1}},
            4: {column: {"x": 1}},
        }
        overrides |= {
            5: {"comment": [1, 2]},
            6: {"guo": {"x": 1}},
            7: dict.fromkeys(ANSWER_SCHEMA, 1),
        }
        return {
            name: cells
            for name, cells in table.items()
            if defect != 8 or name != column
        } | overrides.get(defect, {})

    def damaged(self, text: str) -> str:
        variants = [
            f"```json\n{text}\n```",
            f' \n```\r\n{{"data": {text}}}\r\n```\n',
            f'{{"table": {text}}}',
            f"```{text}```",
            text[:-2],
            f"{text} Done.",
            f"{text},{text}",
            f"{text}]",
            "",
            "null",
            json.dumps({"text": text}),
        ]
        return self.choice(variants) if self.random() < 0.25 else f"{text}\n"

    def reply(self, stage: str) -> dict:
        text = (
            self.answer_text()
            if stage == "json"
            else f"# Report\n{' '.join(self.sample(SOURCES, 2))}"
        )
        texts = self.choices(
            [
                (None, text),
                (text,),
                ("Thinking.", None, text),
                (None, None),
                ("", text),
            ],
            [16, 1, 1, 1, 1],
        )
        usage_fields = self.sample(
            ["input_tokens", "cached_tokens", "output_tokens"], self.randrange(4)
        )
        payload = response(
            *texts[0], **{field: self.randrange(9000) for field in usage_fields}
        )
        payload["output"].append(
            {
                "type": "message",
                "content": self.choice([[], [{"text": None}, {"text": "late"}]]),
            }
        )
        return payload

    def envelope(self, stage: str) -> str:
        timestamp = self.choice(
            [
                "2025-10-05T02:30:00.25",
                "2025-10-05T02:30:00",
                "2025-13-05T02:30:00",
                "2025",
                None,
                7,
            ]
        )
        payload = self.reply(stage)
        if self.random() < 0.1:
            payload["usage"] = {
                "input_tokens": "5",
                "cached_tokens": 1.5,
                "output_tokens": True,
            }
            payload["output"] += [3, None, {"content": "text"}]
        text = json.dumps(
            {"timestamp": timestamp, "response": payload}, indent=2, ensure_ascii=False
        )
        variants = [
            "",
            text[:-5],
            text + "}",
            f"[{text}]",
            '{"response": null}',
            '{"response": []}',
            '{"response": {}}',
        ]
        return (
            self.choice(variants + [f'{{"response": 1, {text[1:]}'])
            if self.random() < 0.15
            else text
        )

    def panel_row(self, bvd_id: str) -> dict:
        row = {
            name: self.maybe(NAMES[:8] if self.random() < 0.7 else NAMES)
            for name in PANEL_SCHEMA
        }
        row |= {
            name: self.company(14) for name in PANEL_SCHEMA if name.endswith("_bvd_id")
        }
        return row | {
            "bvd_id": bvd_id,
            "year": self.year(),
            "establishment_year": self.choice([None, 1990, 1990, 1990, 1996]),
            "jv": self.choice([None, 0, 0, 1, 1, 2]),
            "parent_company_country": self.maybe(COUNTRIES),
            "guo_country": self.maybe(COUNTRIES),
            "parent_company_ownership_years": self.maybe(PERIODS),
            "sources": self.maybe(SOURCES),
        }

    def panel_text(self, rows: list[dict]) -> str:
        header = self.choice(
            [list(PANEL_SCHEMA)] * 3
            + [
                self.sample(list(PANEL_SCHEMA), 15),
                [*PANEL_SCHEMA, "note", " year", "year", ""],
            ]
        )
        text = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        writer = csv.writer(
            text,
            lineterminator=line_ending,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(self.choice([name, name.upper()]) for name in header)
        for row in rows:
            row = row | {
                "jv": self.choice(
                    [row["jv"], "1.0", "1.5", "nan", "-", "1d", "99999999999"]
                )
            }
            writer.writerow(
                [row.get(name) for name in header][: self.choice([30] * 9 + [1, 4])]
            )
        text = text.getvalue()
        variants = [
            text + 'x,"open\n',
            text + "," * 30,
            text + 'a"b,"c"d',
            line_ending + text + line_ending * 2,
            text.rstrip("\r\n"),
        ]
        return self.choice(["", "", "\ufeff"]) + self.choice(
            [text] * 8 + variants + ["", line_ending, '"']
        )

    def files(self, base_names: list[str], content_fn) -> list[dict]:
        names = [
            self.choice(
                [base_name] * 20
                + [
                    f"{base_name}.bak",
                    base_name.upper(),
                    " copy.".join(base_name.rsplit(".", 1)),
                ]
            )
            for base_name in base_names
        ]
        return [
            {"file_name": name, "modified_at": self.time(), "content": content_fn(name)}
            for name in dict.fromkeys(names)
        ]

    def calls(self) -> list[dict]:
        calls = []
        for call_id in self.sample(range(2000), 500):
            stage = self.choice(["websearch", "json"] * 9 + ["other"])
            error = self.choice([None] * 10 + ["timeout", ""])
            calls.append(
                {
                    "call_id": call_id,
                    "bvd_id": self.choice(IDS + IDS[:4] * 3 + ["", "unknown"]),
                    "model": self.choice(MODELS),
                    "stage": stage,
                    "requested_at": self.time(),
                    "logged_at": self.time(),
                    "elapsed_s": self.maybe([self.randrange(4000) / 8], math.nan),
                    "error": error,
                    "response": (
                        self.reply(stage)
                        if self.random() < (0.95 if error is None else 0.2)
                        else None
                    ),
                }
            )
        return self.sample(calls + calls[:60], 560)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    firm_years = [
        {
            "bvd_id_number": generator.company(len(IDS) - 2),
            "old_bvdidnumber": (
                generator.company() if generator.random() < 0.25 else None
            ),
            "year": generator.year(),
            "companyname": generator.maybe(NAMES),
            "name_internat": generator.maybe(NAMES),
            "type_of_entity": generator.maybe(["Bank", "Corporate", "unknown"]),
            "size_category": generator.maybe(["Small", "Large"]),
            "listed_delisted_unlisted": generator.maybe(["Listed", "Delisted", "NA"]),
        }
        for _ in range(300)
    ]
    control_links = [
        {
            "bvd_id_number": generator.company(24),
            "controlling_bvd_id": generator.company(30),
            "year_of_control": generator.year(),
            "orbis_controlling_name": generator.maybe(
                NAMES[:8] + [f"Owner {number}" for number in range(30)]
            ),
            "controlling_firm_name": generator.choice(
                [None, "", f"Spelling {generator.randrange(500)}"]
            ),
            "start_year": generator.bound(),
            "end_year": generator.bound(),
        }
        for _ in range(420)
    ]
    ownership_names = [
        {
            "bvd_id_number": generator.company(),
            "companyname": generator.maybe(
                NAMES[::2] + [f"Firm {number}" for number in range(20)]
            ),
            "controlling_bvd_id": generator.company(8),
            "orbis_controlling_name": (
                generator.maybe(NAMES[::3]) if generator.random() < 0.3 else None
            ),
        }
        for _ in range(70)
    ]
    panel_release = [
        generator.panel_row(generator.choice(IDS[:14] + [""]))
        | {"model": generator.choice(MODELS)}
        for _ in range(400)
    ]

    def generate_keys(count: int) -> list[str]:
        return [
            f"{generator.choice(IDS + ['', 'unknown'])}_{generator.choice(MODELS)}"
            for _ in range(count)
        ]

    def generate_panel_csv(file_name: str) -> str:
        release_rows = [
            row
            for row in panel_release
            if file_name.startswith(f"{row['bvd_id']}_{row['model']}_")
        ]
        return generator.panel_text(
            release_rows[3:]
            + [
                generator.panel_row(generator.company())
                for _ in range(generator.randrange(4))
            ]
        )

    response_names = [
        f"{key}_{stage}.json"
        for stage in ("websearch", "json")
        for key in generate_keys(90)
    ]
    response_names += [
        f"{bvd_id}_model{number}_json.json" for bvd_id in IDS for number in range(2)
    ]
    requests = [
        {
            "bvd_id": generator.company(),
            "model": generator.maybe(MODELS),
            "stage": generator.maybe(["websearch", "json"] * 4 + ["other"]),
            "requested_at": generator.time(),
        }
        for _ in range(120)
    ]
    reviews = [
        {
            "stated_name": generator.maybe(NAMES),
            "registry_name": generator.maybe(NAMES),
            "same_company": generator.choice([0, 1, None, 2]),
        }
        for _ in range(60)
    ]
    return {
        "firm_years": generator.numbered(firm_years),
        "control_links": generator.numbered(control_links),
        "ownership_names": generator.numbered(ownership_names),
        "panel_release": generator.numbered(panel_release),
        "response_files": generator.files(
            response_names,
            lambda name: generator.envelope("json" if "_json" in name else "websearch"),
        ),
        "panel_files": generator.files(
            [
                f"{key}_panel.csv"
                for key in generate_keys(30)
                + [f"{bvd_id}_gpt-5-mini" for bvd_id in IDS]
            ],
            generate_panel_csv,
        ),
        "model_calls": generator.calls(),
        "refresh_requests": generator.numbered(requests, "request_id"),
        "name_reviews": generator.numbered(reviews, "review_id"),
    }

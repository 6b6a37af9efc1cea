"""Generate small random tables with schema-valid dirty data.

Values are drawn from small pools, so duplicate keys, tied timestamps and overlapping versions
are common. All names, email addresses and malformed documents are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from slatehouse.functions.times import END_OF_TIME

# Dates on and around the queries' default bounds, one with a DST gap, and clock-skew outliers.
DAYS = (
    "2022-12-31 2023-01-01 2023-01-22 2023-01-23 2023-01-24 2023-01-25 2023-02-06 2023-03-12 "
    "1969-12-31 2024-02-29"
).split()
EDGE_CASE_BATCH_IDS = ["", "2023-02-30", "día/1 %", "__HIVE_DEFAULT_PARTITION__"]
MINUTES = [0, 0, 10, 30, 59, 60, 90, 121, 150, 180, 720, 1409, 1430, 1439]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-30 10:00:00.0",
    "2023-01-23 10:00:00",
    "2023-01-23T10:00:00.0",
    "2023-01-23 24:00:00.0",
    "2023-01-23 10:00:00.1234567",
    "2023-01-23 10:00:00.0\n",
    " 2023-01-23 10:00:00.0",
]
INVALID_DOCUMENTS = [
    None,
    "",
    "{}",
    "null",
    "[1]",
    "[null]",
    '["{}"]',
    '[{"id": "a"}',
    "[] []",
    "[[]]",
]
USERS = ["007"] * 4 + ["7", "010", "", "Ünal", "ｚ", "😀", None]
PRODUCTS = ["algebra"] * 4 + [
    "español",
    "ESPAÑOL",
    "civics",
    " Civics ",
    "art",
    "",
    None,
]
VERBS = ["selected", "opened", "attempted", "finished"] * 2 + ["Opened ", "waved", None]
OBJECTS = ["tile", "clip", "CLIP", "two\nlines", None]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "É@x.example",
    "é@x.example",
    " ",
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    fact_rows = [rng.fact_row() for _ in range(900)]
    fact_rows += rng.sample(fact_rows, 60)
    raw_rows = [rng.raw_row(row_id) for row_id in rng.numbers(400)]
    staged_rows = [rng.staged_row(row_id) for row_id in rng.numbers(160)]
    return {
        "fact_events": fact_rows,
        "raw_events": raw_rows,
        "staged_events": staged_rows,
        "event_files": [rng.event_file(i) for i in range(50)],
        "batch_manifest": rng.manifest(fact_rows),
        "dim_user_type2": [rng.user_version(row_id) for row_id in rng.numbers(70)],
        "user_changes": [rng.user_change(row_id) for row_id in rng.numbers(90)],
        "user_roster": [
            {"roster_no": row_id, **rng.profile()} for row_id in rng.numbers(25)
        ],
        "dim_product": rng.members(
            ["algebra", "algebra", "español", "civics", "unused", "", None],
            ("product_sk", "product_name", "subject_area", "is_active"),
        ),
        "dim_verb": rng.members(
            ["selected", "selected", "opened", "attempted", "finished", None],
            ("verb_sk", "verb", "verb_category", "is_active"),
        ),
        "dim_object": rng.members(
            ["tile", "tile", "tile", "clip", None],
            ("object_sk", "object_type", "object_category", "is_interactive"),
        ),
        "app_event_files": [rng.event_file(i) for i in range(30)],
        "file_uploads": [rng.upload(row_id) for row_id in rng.numbers(30)],
        "amended_manifest": [
            (i, "hub", day, i % 4) for i, day in enumerate(DAYS + EDGE_CASE_BATCH_IDS)
        ],
    }


def generate_sparse_tables(seed: int) -> dict[str, list[dict]]:
    """Downsample the messy tables so that some batches and branches have no valid rows."""
    rng = _RandomDataGenerator(seed)
    messy_tables = generate_messy_tables(seed)
    tables = {
        name: rng.sample(rows, min(len(rows) // 2, 12))
        for name, rows in messy_tables.items()
    }
    for row in (tables["raw_events"] + tables["staged_events"])[::2]:
        row["id"] = None
    return tables | {"batch_manifest": rng.manifest(tables["fact_events"])}


class _RandomDataGenerator(random.Random):
    def rarely(self, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def numbers(self, count: int) -> list[int]:
        return [2**53 + offset for offset in self.sample(range(count * 3), count)]

    def time(self, day: str | None = None) -> datetime:
        offset = timedelta(
            minutes=self.choice(MINUTES), microseconds=self.rarely([1, 500_000], 0)
        )
        return datetime.fromisoformat(day or self.choice(DAYS)) + offset

    def time_text(self, day: str) -> str:
        text = self.time(day).isoformat(" ", "microseconds")
        return text[: self.choice([21, 22, 26])]

    def event(self) -> dict:
        return {
            "id": self.rarely([None, "", "E1"], f"e{self.randrange(24)}"),
            "user_id": self.choice(USERS + ["stranger"]),
            "verb": self.choice(VERBS),
            "object": self.choice(OBJECTS),
            "product": self.choice(PRODUCTS),
        }

    def fact_row(self) -> dict:
        event_time = self.time()
        day = self.rarely(DAYS + EDGE_CASE_BATCH_IDS, event_time.date().isoformat())
        return self.event() | {
            "time_stamp": event_time,
            "batch_date": day,
            "elt_created_at": self.time(),
        }

    def staged_row(self, stage_no: int) -> dict:
        branch_no = self.randrange(1, 6)
        created_at = datetime(2023, 2, branch_no) - timedelta(seconds=self.randrange(2))
        return self.fact_row() | {
            "stage_no": stage_no,
            "branch_name": ["", "Load_2", "load-3", "load_4", "lôad 5/"][branch_no - 1],
            "elt_created_at": created_at,
        }

    def raw_row(self, record_no: int) -> dict:
        day = self.choice(DAYS)
        batch_id = self.rarely([None, *DAYS, *EDGE_CASE_BATCH_IDS], day)
        invalid_timestamps = (
            INVALID_TIMESTAMPS
            if batch_id is None or batch_id > "2023-01-24"
            else [None]
        )
        return self.event() | {
            "record_no": record_no,
            "time_stamp": self.rarely(invalid_timestamps, self.time_text(day)),
            "batch_id": batch_id,
            "batch_date": self.rarely([None, day], batch_id),
            "elt_created_at": self.time(day)
            + timedelta(days=self.choice([-2, 0, 1, 1, 7, 9])),
            "source_file": f"hub_1/{self.rarely(['copy'], day)}_{self.randrange(3)}.json",
        }

    def record(self, day: str) -> dict:
        common = self.event()
        event_id = common.pop("id")
        user_id = common.pop("user_id")
        common["userId"] = self.rarely([7, 204918377350], user_id)
        common["timestamp"] = self.rarely(
            INVALID_TIMESTAMPS, self.time_text(self.rarely(DAYS, day))
        )
        common |= self.rarely(
            [{"durationMs": 2**40}, {"durationMs": None}, {"Verb": "x"}], {}
        )
        extras = [
            {
                "context": {
                    "device": {"kind": "tablet", "build": 12},
                    "tags": ["b", "a", None],
                }
            },
            {"context": {"device": None, "tags": []}},
            {"a": {"b c": {"d": {"e": 1.5, "f": True}}, "g": {}}, "a_g": [{"h": 1}]},
            {"common": None},
            {"common": "text"},
            {"common": [1]},
        ]
        return {"id": event_id, "common": common} | self.rarely(extras, {})

    def event_file(self, file_no: int) -> dict:
        day = self.choice(DAYS)
        records = [self.record(day) for _ in range(self.choice([0, 1, 9, 20]))]
        content = json.dumps(
            records, indent=self.choice([None, 2]), ensure_ascii=file_no % 2 == 0
        )
        invalid_names = ["export.json", f"copy_{day}.json", "2023-02-30_x", "_"]
        name = self.rarely(invalid_names, f"{day}_a.json")
        return {
            "file_path": f"landing/hub_{file_no}/{name}",
            "arrived_at": datetime(2023, 2, self.randrange(1, 5)),
            "content": (
                INVALID_DOCUMENTS[file_no]
                if file_no < len(INVALID_DOCUMENTS)
                else content
            ),
        }

    def upload(self, upload_no: int) -> dict:
        """Generate a small upload from a limited set of paths, so paths repeat and days have few events."""
        records = [self.record(self.choice(DAYS)) for _ in range(self.randrange(4))]
        return {
            "upload_no": upload_no,
            "file_path": f"landing/hub/{self.choice(DAYS)}_a.json",
            "arrived_at": datetime(2023, 2, self.randrange(1, 5)),
            "content": self.choice(
                [json.dumps(records)] * 2 + [self.choice(INVALID_DOCUMENTS)]
            ),
        }

    def manifest(self, fact_rows: list[dict]) -> list[dict]:
        """Generate expected counts near the published counts, so only some loads pass validation."""
        rows = []
        for day in self.sample(DAYS + EDGE_CASE_BATCH_IDS, 12) + ["2023-02-07"]:
            total = sum(row["batch_date"] == day for row in fact_rows) + self.choice(
                [-1, 0, 0, 1, 1, 2]
            )
            for sender_count in (total // 2, total - total // 2):
                rows.append((len(rows), f"hub_{len(rows)}", day, sender_count))
        return rows

    def profile(self) -> dict:
        user_id = self.choice(USERS + [f"u{i}" for i in range(14)])
        return {
            "user_id": user_id,
            "first_name": "Ada",
            "last_name": self.rarely(["Ng", "", None], "Roe"),
            "email": self.rarely(EMAILS, None),
            "user_type": self.rarely(["teacher", None], "student"),
            "grade_level": "K",
            "school_id": self.choice(["s1", "s1", "s2", None]),
        }

    def user_version(self, user_sk: int) -> dict:
        start, end = sorted([self.time(), self.choice([self.time(), END_OF_TIME])])
        return self.profile() | {
            "user_sk": user_sk,
            "effective_date": self.rarely([None, self.time()], start),
            "expiration_date": self.rarely([None, start], end),
            "is_current": self.rarely([None, True, False], end == END_OF_TIME),
            "created_at": start,
            "updated_at": self.rarely([None], start),
        }

    def user_change(self, change_id: int) -> dict:
        timestamps = {
            "changed_at": self.rarely([None], self.time()),
            "received_at": self.time(),
        }
        return {"change_id": change_id, **self.profile(), **timestamps}

    def members(self, names: list, columns: tuple[str, ...]) -> list[dict]:
        rows = (
            (
                key,
                name,
                self.choice(["A", "B", "C", None]),
                self.choice([True, True, False, None]),
            )
            for key, name in zip(self.numbers(len(names)), names, strict=True)
        )
        return [dict(zip(columns, row, strict=True)) for row in rows]

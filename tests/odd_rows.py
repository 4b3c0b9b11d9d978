"""Generate small tables with many ties, boundary values, nulls, duplicates and a skewed user key.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import math
import random

from tests.rows import (
    DAY,
    MINUTE,
    MONDAY,
    at,
    info,
    init,
    letter,
    match,
    message,
    purchase,
)

USERS = ["guest"] * 8 + ["ann", "ANN", "ann ", "bob", "7", "07", "", "é🎲", "￿", 'q"\\']
USERS += [f"p{n}" for n in range(8)]
PLATFORMS = ["phone", "Phone", " phone", "große", "désk"]
PRODUCTS = ["gems.s", "gems.s", "gems.m", " Gems.s ", "chest.l", "a.b.c", ".", "plain"]
COUNTRY_IDS = ["1", "2", "3", "9", " 1", "01", "zz"]

RULES = [
    (10, "init", "platform", "trim", None),
    (20, "init", "platform", "uppercase", ""),
    (30, "init", "country", "trim", None),
    (40, "init", "country", "map_id_to_name", "country_name"),
    (50, "init", "country_name", "reverse", "it's `odd` ${key}.x"),
    (55, "init", "user-id", "map_id_to_name", "time"),
    (56, "init", "platform", "reverse", "Event-Type"),
    (60, "match", "user-a-postmatch-info.platform", "uppercase", None),
    (70, "match", "user-b-postmatch-info.device", "reverse", "platform"),
    (80, "match", "winner.platform", "uppercase", None),
    (81, "match", "winner", "uppercase", "user-a-postmatch-info"),
    (82, "match", "user-a-postmatch-info.device", "uppercase", None),
    (83, "match", "user-a-postmatch-info", "reverse", None),
    (84, "match", "user-b-postmatch-info", "map_id_to_name", None),
    (85, "match", "event-type", "uppercase", None),
    (90, "in-app-purchase", "nowhere", "no_such_transform", None),
    (110, "in-app-purchase", "user-id", "reverse", "user_token"),
    (100, "in-app-purchase", "product-id", "trim", None),
    (120, "in-app-purchase", "user_token", "reverse", "user-id"),
    (130, "tutorial-step", "platform", "uppercase", None),
]

_EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        '""',
        '"5"',
        "5",
        "4",
        "-1",
        "-0",
        "5.0",
        "-0.5",
        "-0.0",
        "17e11",
        "1E-3",
        "1e400",
        "-1e400",
    ),
    *(
        "253402300799999",
        "253402300800000",
        "9" * 19,
        "9" * 45,
        "9" * 22 + ".0",
        "[]",
        '["a:b",{"c":5.0}]',
        "{}",
    ),
    *(
        '{"a":{"b/~":{"c":null,"c":[1]}}}',
        '"null"',
        '"a:b"',
        r'"\"{\\" \n"',
        '"{}"',
        '"Infinity"',
    ),
    *(json.dumps("🎲" * length) for length in (10, 11, 50, 51, 200, 201)),
    json.dumps(json.dumps(info())),
    json.dumps(info()),
]
_EDGE_CASE_KEYS = [
    "Time",
    "geo.zone",
    "",
    " time",
    "a:type",
    "end",
    "corrupt",
    "country_name",
    "platform",
    "user-a",
]
_NON_EVENT_PAYLOADS = [
    *(
        None,
        b"",
        b" \n",
        b"null",
        b"true",
        b"17",
        b'"text"',
        b"[]",
        b"[1,]",
        b"{}",
        b"ping",
        b"\xff\xfe{\x00}\x00",
    ),
    *(
        b"{} x",
        b"{}{}",
        b"{},{}",
        b"{}]",
        b'{},null],"end":true}',
        b'{}],"items":[{}',
        b"1,2",
    ),
    *(b'{"a":NaN}', b"{'a':1}"),
    *(
        b'{"a":01}',
        b'{"a":1.}',
        b'{"a":+1}',
        b'{"a":"\t"}',
        b'{"a":"\\x"}',
        b'{"a":1,}',
        b"/**/{}",
        b"\xef\xbb\xbf{}",
    ),
    *(
        b'"\xed\xa0\x80"',
        b"\xf0\x9f\x8e",
        b"\xc0\xaf\xe0\x80\xf4\x90\x80",
        b"\x0c{}",
        b"{}\x00",
        b"-Infinity",
    ),
]


class _RandomEventGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def arrival(self, num_days: int) -> int:
        """Return a minute-aligned arrival time within an hour of midnight, to produce ties and exact boundary hits."""
        return (
            MONDAY
            + self.randrange(-num_days + 1, 1) * DAY
            + self.randrange(-60, 60) * MINUTE
        )

    def clock(self, arrival_ms: int) -> int:
        if self.random() < 0.1:
            return self.choice(
                [
                    0,
                    0,
                    0,
                    arrival_ms // 1000,
                    arrival_ms * 1000,
                    arrival_ms + 400 * DAY,
                    -1,
                ]
            )
        return arrival_ms - self.choice(
            [
                0,
                0,
                1,
                MINUTE,
                10 * MINUTE,
                10 * MINUTE + 1,
                -MINUTE,
                -MINUTE - 1,
                2 * DAY,
            ]
        )

    def user(self) -> str:
        return (
            self.choice(USERS) if self.random() < 0.85 else f"rare{self.randrange(40)}"
        )

    def event(self, arrival_ms: int) -> dict:
        user_id = self.choice([self.user()] * 9 + [7])
        time_ms = self.clock(arrival_ms)
        match_event = match(
            self.user(), self.user(), time_ms, self.choice([1, 5, 5, 5, 9])
        )
        if self.random() < 0.3:
            del match_event["user-b-postmatch-info"]
        init_event = init(
            user_id,
            time_ms,
            country=self.choice(COUNTRY_IDS),
            platform=self.choice(PLATFORMS),
        )
        purchase_event = purchase(
            user_id, self.choice([0, 2, 4.99, 0.0001]), time_ms, self.choice(PRODUCTS)
        )
        return self.choice([init_event, purchase_event, match_event])

    def spelled(self, value: object, dirt: float) -> str:
        """Serialize to JSON with random whitespace and key order, and missing, mistyped, extra or duplicate fields."""
        if not isinstance(value, dict):
            text = json.dumps(value, ensure_ascii=self.random() < 0.5)
            return (
                text.replace("i", "\\u0069").replace("m", "\\u006D")
                if self.random() < 0.05
                else text
            )
        members = [
            (key, self.spelled(field_value, dirt)) for key, field_value in value.items()
        ]
        while members and self.random() < dirt:
            key = self.choice(
                [self.choice(_EDGE_CASE_KEYS)] + [self.choice(members)[0]] * 3
            )
            members = (
                [pair for pair in members if pair[0] != key]
                if self.random() < 0.6
                else members
            )
            members += (
                [(key, self.choice(_EDGE_CASE_VALUES))] if self.random() < 0.8 else []
            )
        if self.random() < 0.3:
            self.shuffle(members)
        space = self.choice(["", " ", "\n\t"])
        return (
            "{"
            + ",".join(
                f"{space}{self.spelled(key, 0)}{space}:{space}{text}"
                for key, text in members
            )
            + "}"
        )

    def payload(self, value: dict, dirt: float) -> bytes | None:
        encoded = self.spelled(value, dirt).encode()
        if self.random() > dirt / 2:
            return encoded
        pos = self.randrange(len(encoded))
        corrupted = (
            encoded[:pos]
            + bytes([self.choice(b'"\\{}[],: 0\xe9\x00')])
            + encoded[pos + self.randrange(2) :]
        )
        padded = b" " + encoded + b"\r\n"
        wrapped = b"[%s]" % encoded
        return self.choice(
            [
                self.choice(_NON_EVENT_PAYLOADS),
                encoded[:pos],
                corrupted,
                corrupted,
                padded,
                wrapped,
            ]
        )

    def topic(self, size: int, make_record, dirt: float) -> list[dict]:
        rows, offset = [], 2**16 - size
        for _ in range(size):
            offset += self.choice([1] * 50 + [2, 70_000])
            arrival_ms = self.arrival(2)
            is_duplicate = rows and self.random() < 0.05
            payload = (
                self.choice(rows)["payload"]
                if is_duplicate
                else self.payload(make_record(arrival_ms), dirt)
            )
            rows.append(
                message(
                    offset,
                    payload,
                    arrival_ms,
                    self.choice([0, 0, 0, 1, 5]),
                    self.maybe(self.user()),
                )
            )
        return rows

    def clean_event(self, arrival_ms: int) -> dict:
        return self.event(arrival_ms) | {
            "country_name": self.maybe(
                self.choice(["Aldermere", "Brevonia", "UNKNOWN"])
            )
        }

    def dead_letter(self, clean_events: list[dict]) -> dict:
        reasons = [
            "decode: near byte 17",
            "schema: <a; 1> is no <b>; 22 < 3; ; 4 < 5",
            "schema:x",
            "odd: ",
            "none",
        ]
        reasons += [5, None]
        original = self.choice(
            [self.choice(clean_events[:40])] * 5
            + [json.dumps(init()), [init()], {}, 5.0, None]
        )
        return letter(
            original,
            self.choice(reasons),
            self.choice([MONDAY, MONDAY + 1, -5, 2**63, 1.0, "7"]),
        )

    def log(self, size: int, make_fields) -> list[dict]:
        rows = []
        for event_id in self.sample(range(-(2**22), 2**22), size):
            logged_ms = self.arrival(self.choice([1, 1, 16, 40]))
            header = {
                "event_id": event_id,
                "logged_at": at(logged_ms),
                "time_ms": self.maybe(self.clock(logged_ms)),
            }
            rows.append(header | make_fields())
        return self.with_copies(rows)

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def fields(self, **choices: list) -> dict:
        return {
            name: self.maybe(self.choice(values)) for name, values in choices.items()
        }

    def logged_match(self) -> dict:
        a = self.maybe(self.user())
        b = self.maybe(self.user())
        postmatch_info = {
            f"user_{side}_postmatch_info": self.maybe(
                self.fields(
                    coin_balance_after_match=[0, 50, 900, -5, 10**12, 10**12 + 1],
                    level_after_match=[-1, 0, 3, 3, 8, 20],
                    device=["Slab 7", "Dart", "x" * 201],
                    platform=PLATFORMS,
                )
            )
            for side in "ab"
        }
        durations = [-3, 0, 29, 30, 95, 70_000, 2**60 + 1]
        match_fields = self.fields(
            winner=[a, a, a, b, b, "eve"], game_tier=[1, 5, 5, 7], duration=durations
        )
        return {"user_a": a, "user_b": b} | postmatch_info | match_fields


def generate_raw_payloads(seed: int, size: int) -> list[bytes | None]:
    rng = _RandomEventGenerator(seed)
    return _NON_EVENT_PAYLOADS + [
        rng.payload(rng.event(MONDAY), dirt=0.4) for _ in range(size)
    ]


def tables(seed: int) -> dict[str, list]:
    rng = _RandomEventGenerator(seed)
    clean_events: list[dict] = []

    def generate_clean_event(arrival_ms: int) -> dict:
        clean_events.append(rng.clean_event(arrival_ms))
        return clean_events[-1]

    purchase_values = [0.0, 0.99, 4.99, 4.99, 19.99, -1.0, math.nan, math.inf]
    return {
        "raw_topic": rng.with_copies(rng.topic(900, rng.event, dirt=0.15)),
        "clean_topic": rng.topic(1200, generate_clean_event, dirt=0.08),
        "dlq_topic": rng.topic(250, lambda _: rng.dead_letter(clean_events), dirt=0.06),
        "init_log": rng.log(
            350,
            lambda: rng.fields(
                user_id=[rng.user()], country=COUNTRY_IDS, platform=PLATFORMS
            ),
        ),
        "purchase_log": rng.log(
            400,
            lambda: rng.fields(
                user_id=[rng.user()],
                purchase_value=purchase_values,
                product_id=PRODUCTS,
            ),
        ),
        "match_log": rng.log(500, rng.logged_match),
        "user_dim_store": rng.with_copies(
            [
                rng.fields(
                    uid=[rng.user()],
                    country_name=["Caldrossa", "UNKNOWN", None],
                    platform=["A", "B"],
                )
                | {"batch_id": rng.randrange(3)}
                for _ in range(60)
            ]
        ),
        "dq_rules": RULES,
    }

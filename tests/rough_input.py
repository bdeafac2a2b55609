"""Generate dirty landing tables full of key collisions, duplicates and malformed values.

All data is synthetic, including the names, addresses and malformed JSON. IDs and timestamps are
drawn from small pools so that ties, duplicates and shared keys are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import at

PLAN_IDS = [1, 2, 3, 4, 5, 6, 7, -8, 2**63 - 1]
EXTERNAL_IDS = [1, 2, 3, 11, 12, 13, 14, 15, 2**40]
DISCIPLINE_IDS = [1, 2, 3, 4, 5, 6, 11, 12, 2**40]
CODES = [
    "7",
    "42",
    "042",
    " 42",
    "100",
    "-5",
    "9",
    "",
    "x12345678",
    "１２",
    "1" * 25,
    "9\n",
]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "я",
    "😀",
    "￮",
    'q"\\,',
    "l1\r\nl2\r",
    "z" * 120,
]
STATUSES = ["AC", "AC", "AR", "EX", "RE", "WK", "ac", "", "S" * 21, "S" * 22]
# 02:30 on 10 March 2024 falls in the daylight saving time gap in New York.
TIMES = [at(day, hour) for day in (1, 2, 4, 10) for hour in (0, 2.5, 23.99)]
DAYS = sorted({time.date() for time in TIMES})
WRONG_TYPE_VALUES = [None, None, 1.5, True, [1], {"id": 1}]
BAD_BODIES = [
    None,
    "",
    " \t\r\n",
    " ",
    "<html>Bad gateway</html>",
    "{}",
    "[]",
    "null",
    "7",
    '{"detail": "Not found."}',
    '{"detail": "not found."}',
    '{"id": "x", "results": {}}',
    '[{"id": 1, "results": []}]',
    '{"id": 1, "results": [{"id": 1}]',
    '{"id": 1, "results": []} trailing',
    '{"id": 1, "results": []}]',
    '{"id": 1, "results": []}, 5',
    '{"id": 1, "results": [],}',
    '{"id": 1, "results": [], "x": NaN}',
    "{'id': 1, 'results': []}",
]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _DirtyDataGenerator(seed)
    return {
        "plan_pages": generator.pages(generator.plan, PLAN_IDS),
        "practice_pages": generator.pages(generator.practice, PLAN_IDS),
        "course_pages": generator.pages(generator.course, PLAN_IDS),
        "plan_responses": generator.answers(
            generator.detail, [*PLAN_IDS[1:], 99], ["1"]
        ),
        "markup_responses": generator.answers(
            generator.markup, DISCIPLINE_IDS, [*CODES, "unlisted"]
        ),
        "year_responses": generator.answers(
            generator.year, PLAN_IDS, ["1:2022/2023", "1:2021/2022"]
        ),
        "discipline_responses": generator.answers(
            generator.syllabus, [*DISCIPLINE_IDS, 99], ["1"]
        ),
        "plan_files": generator.files(),
        "unit_listings": generator.unit_rows(),
        "assessment_records": generator.numbered(generator.assessment, 120),
        "discipline_log": generator.numbered(generator.log_entry, 150),
    }


class _DirtyDataGenerator(random.Random):
    def rarely(self, probability=0.1):
        return self.random() < probability

    def nullable(self, values):
        return None if self.rarely(0.15) else self.choice(values)

    def leaf(self, values):
        """Pick a value, occasionally casting between int and str or returning a null or wrong type."""
        if self.rarely():
            return self.choice(WRONG_TYPE_VALUES)
        value = self.choice(values)
        if type(value) is int and self.rarely(0.2):
            return str(value)
        if value in ("7", "42", "2", "4", "2021") and self.rarely(0.3):
            return int(value)
        return value

    def array(self, make_element, max_size=3):
        if self.rarely():
            return self.choice([None, "[]", {}, 3])
        size = self.randint(0, max_size)
        return [
            self.choice([None, 3, []]) if self.rarely(0.05) else make_element()
            for _ in range(size)
        ]

    def spell(self, value):
        """Serialize to JSON with shuffled keys, some nulls omitted, and random escaping and indentation."""

        def shuffle_keys(node):
            if isinstance(node, list):
                return [shuffle_keys(item) for item in node]
            if isinstance(node, dict):
                keys = self.sample(list(node), len(node))
                included_keys = [
                    key for key in keys if node[key] is not None or self.rarely(0.5)
                ]
                return {key: shuffle_keys(node[key]) for key in included_keys}
            return node

        indent = self.choice([None, 1])
        return json.dumps(
            shuffle_keys(value), ensure_ascii=self.rarely(0.5), indent=indent
        )

    def numbered(self, make_row, count):
        rows = [(row_id, *make_row()) for row_id in range(1, count + 1)]
        rows += self.choices(rows, k=count // 5)
        return self.sample(rows, len(rows))

    def recurring(self, make_payload, ids):
        """Return a record factory in which each ID switches randomly between two payload versions."""
        versions_by_id = {key: [make_payload(), make_payload()] for key in ids}

        def make_record():
            key = self.choice(ids)
            return {
                "id": self.leaf([key]),
                "ID": self.choice(WRONG_TYPE_VALUES),
                **self.choice(versions_by_id[key]),
            }

        return make_record

    def responses(self, make_body, request_keys, count):
        def make_row():
            text = (
                self.choice(BAD_BODIES) if self.rarely(0.2) else self.spell(make_body())
            )
            status = self.choice([None, 404, 500]) if self.rarely() else 200
            return self.choice(request_keys), status, text, self.choice(TIMES)

        return self.numbered(make_row, count)

    def pages(self, make_payload, ids):
        make_record = self.recurring(make_payload, ids)

        def make_body():
            return {
                "count": self.leaf([0, 5, 9]),
                "results": self.array(make_record, 5),
            }

        return self.responses(make_body, ["1:1", "1:2", "2:1", "3", ":4:5"], 45)

    def answers(self, make_payload, ids, request_keys):
        return self.responses(self.recurring(make_payload, ids), request_keys, 90)

    def entry(self):
        entry = {
            "id": self.leaf(DISCIPLINE_IDS),
            "discipline_code": self.leaf(CODES),
            "title": self.leaf(TEXTS),
            "description": self.leaf(TEXTS[:4]),
        }
        # An approved entry without an ID would empty the markup backlog, leaving its other rules untested.
        return {
            **entry,
            "status": self.leaf(
                STATUSES[2:] if entry["id"] in WRONG_TYPE_VALUES else STATUSES
            ),
        }

    def plan(self):
        fields = self.array(lambda: {"ap_isu_id": self.leaf(EXTERNAL_IDS)}, 4)
        entries = self.array(self.entry, self.choice([2, 30]))
        return {
            "academic_plan_in_field_of_study": fields,
            "wp_in_academic_plan": entries,
        }

    def practice(self):
        return {"title": self.leaf(TEXTS[:4]), "description": self.leaf(TEXTS[:2])}

    def course(self):
        def make_topic():
            program = self.nullable([{"discipline_code": self.leaf(CODES)}])
            return {
                "discipline_section": self.nullable([{"work_program": program}, "none"])
            }

        return {
            "title": self.leaf(TEXTS),
            "institution": self.nullable([{"title": self.leaf(TEXTS[-2:])}, {}]),
            "topic_with_online_course": self.array(make_topic, 6),
        }

    def detail(self):
        def make_field_of_study():
            qualification = self.leaf(
                ["bachelor", "master", "Master", "specialist" * 3]
            )
            return {
                "year": self.leaf([2022, 2022, 2023, 2024, 2**31]),
                "qualification": qualification,
            }

        return {
            "ap_isu_id": self.leaf(EXTERNAL_IDS[:5]),
            "on_check": self.leaf(["verified", "verified", "Verified", "in_work" * 3]),
            "laboriousness": self.leaf([120, 240, 2**40]),
            "academic_plan_in_field_of_study": self.array(make_field_of_study, 5),
        }

    def skills(self):
        return self.array(
            lambda: {"id": self.leaf([1, 2, 3, 10, 20]), "name": self.leaf(TEXTS)}, 2
        )

    def markup(self):
        return {
            "title": self.leaf(TEXTS),
            "discipline_code": self.leaf([*range(5, 120), "x"]),
            "prerequisites": self.skills(),
            "outcomes": self.skills(),
        }

    def year(self):
        return {
            "ap_isu_id": self.leaf(EXTERNAL_IDS),
            "title": self.leaf(TEXTS),
            "work_programs": self.array(self.entry),
        }

    def syllabus(self):
        return {
            **self.markup(),
            "description": self.leaf(TEXTS),
            "structural_unit": self.leaf(
                [{"id": self.leaf([1, 2]), "title": self.leaf(TEXTS)}]
            ),
            "discipline_sections": self.array(lambda: {"name": self.leaf(TEXTS)}),
            "bibliographic_reference": self.array(
                lambda: {"description": self.leaf(TEXTS)}
            ),
            "certification_evaluation_tools": self.array(
                lambda: {"name": self.leaf(TEXTS)}
            ),
            "expertise_status": self.leaf(STATUSES),
        }

    def module(self, depth=1):
        submodules = (
            self.array(lambda: self.module(depth + 1), 2) if depth < 13 else None
        )
        return {
            "name": self.leaf(TEXTS),
            "disciplines": self.array(
                lambda: {"credits": self.leaf([0, 3, -2, 2**40])}
            ),
            "modules": submodules,
        }

    def export(self):
        return {
            "id": self.leaf(EXTERNAL_IDS),
            "direction_id": self.leaf(["7", "42", "", "x"]),
            "direction_code": self.leaf(["01.03", "01.04", "0" * 11, None]),
            "direction_name": self.leaf(TEXTS),
            "edu_program_id": self.leaf(["7", "07"]),
            "faculty_id": self.leaf(["7", "42", "100", " 7"]),
            "faculty_name": self.leaf(TEXTS[:4]),
            "training_period": self.leaf(["2", "4", "4", "5", "five years"]),
            "military_department": self.leaf([True, False, "true", 1]),
            "total_intensity": self.leaf([120, "240", "many"]),
            "selection_year": self.leaf(
                ["2018", "2020", "2021", "02021", "2022", "2023", "soon"]
            ),
            "disciplines_blocks": self.array(self.module),
        }

    def files(self):
        stems = [*EXTERNAL_IDS, 99, "011"]
        names = [
            f"{stem}{suffix}"
            for stem in stems
            for suffix in (".json", "_old.json", ".JSON")
        ]
        bodies = [self.spell({"result": self.array(self.export, 12)}) for _ in names]
        return [
            (name, body[: self.choice([0, -1])] if self.rarely() else body)
            for name, body in zip(names, bodies)
            if not self.rarely(0.3)
        ]

    def listed_discipline(self):
        def make_editor():
            names = {
                key: self.leaf(TEXTS)
                for key in ("first_name", "last_name", "isu_number")
            }
            return {
                "id": self.leaf(range(1, 25)),
                "username": self.leaf(["u"]),
                **names,
            }

        if self.rarely():
            return self.choice(BAD_BODIES)
        discipline = {**self.entry(), "id": self.leaf([*DISCIPLINE_IDS[1:], 98, 99])}
        return self.spell({**discipline, "editors": self.array(make_editor)})

    def unit_rows(self):
        rows = []
        for unit_id in (1, 2, 3, 10, 20, 2**40):
            titles = [self.nullable([*TEXTS[:4], TEXTS[-1]]) for _ in range(2)]
            listings = [
                (self.choice(titles), self.listed_discipline()) for _ in range(6)
            ]
            snapshots = [
                listings,
                listings,
                listings + listings[:1],
                listings[2:],
                [(titles[0], None)],
            ]
            for timestamp in self.sample(TIMES, 7):
                rows += [
                    (unit_id, title, text, timestamp)
                    for title, text in self.choice(snapshots)
                ]
        return self.sample(rows, len(rows))

    def assessment(self):
        defaults = [
            "test",
            "a",
            "",
            True,
            3,
            1,
            Decimal("1.5"),
            Decimal(2),
            "[]",
            "b",
            1,
        ]
        alternatives = [
            "exam",
            "A",
            " ",
            False,
            9,
            2,
            Decimal("2.0000000001"),
            Decimal(0),
            "",
            "",
            77,
        ]
        values = [
            self.choice([b, b, None]) if self.rarely() else a
            for a, b in zip(defaults, alternatives)
        ]
        return self.nullable(range(1, 25)), *values, self.choice(TIMES)

    def log_entry(self):
        timestamp = datetime(2022, 12, 20) + timedelta(hours=37.5 * self.randrange(40))
        codes = [*CODES, *map(str, range(300))]
        texts = map(self.nullable, (codes, TEXTS, TEXTS[:4], STATUSES[:6]))
        return self.nullable([*DISCIPLINE_IDS, *range(90, 120)]), *texts, timestamp

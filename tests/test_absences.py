"""Absence alerts over arriving roll calls; all marks are made up for the tests."""

import random
from datetime import date, timedelta

from schoolstar.plans.roll_call import current_marks
from schoolstar.sources.raw import raw_schema
from schoolstar.streaming import absences as AB


def run(spark, folder, parts):
    """The alerts after each part has landed and the stream was started anew."""
    seen = []
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, raw_schema("raw_roll_call")).coalesce(1).write.parquet(f"{folder}/landing/part={i}")
        AB.start_absence_alerts(spark, f"{folder}/landing/*", f"{folder}/out", f"{folder}/checkpoint", state_partitions=2).awaitTermination()
        alerts = AB.current_alerts(spark.read.parquet(f"{folder}/out")).collect()
        seen.append(sorted((r.student_id, r.first_date.day, r.last_date.day, r.num_days) for r in alerts))
    return seen


def mark(student, day, status="absent", recorded="1", lesson="1"):
    values = {"student_id": student, "class_id": lesson, "school_date": f"2024-03-{day:02}", "status": status, "recorded_at": recorded}
    return tuple(values[c] for c in raw_schema("raw_roll_call").names)


def test_late_and_changed_marks_correct_alerts(spark, scratch):
    first = [mark("1", d) for d in (4, 5, 8, 11, 12)] + [mark("2", 4), mark("2", 5), mark(None, 6), mark("2", 6, "ill")]
    late = [mark("1", 6, "present", None), mark("02", 1), mark("2", 5, "excused", None, "7")]
    changed = [mark("1", 6, "absent", "0"), mark("2", 5, "absent", "2", "7"), mark("1", 12, "present", "2")]
    assert run(spark, scratch, [first, late, changed]) == [
        [(1, 4, 12, 5)], [(1, 8, 12, 3)], [(1, 4, 11, 5), (2, 1, 5, 3)],
    ]


def test_alerts_equal_those_of_all_marks_at_once(spark, scratch):
    draw = random.Random(5)
    rows = [mark(str(draw.randint(1, 12)), draw.randint(1, 28), draw.choice(["absent"] * 6 + ["present", "excused"]),
                 draw.choice([None, "1", "2", "3"]), draw.choice("12")) for _ in range(900)]
    days = {}
    for m in current_marks(spark.createDataFrame(rows, raw_schema("raw_roll_call"))).collect():
        days.setdefault((m.student_id, m.school_date), []).append(m.status == "absent")
    expected = []
    for student in range(1, 13):
        line = "".join("a" if all(days[student, d]) else "p" for d in
                       (date(2024, 3, 1) + timedelta(i) for i in range(28)) if (student, d) in days)
        expected += [(student, len(part)) for part in line.split("p") if len(part) >= 3]
    last = run(spark, scratch, [rows[:500], rows[500:]])[-1]
    assert expected and [(student, n) for student, _, _, n in last] == expected

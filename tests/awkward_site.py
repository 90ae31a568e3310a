"""Edge-case site data: boundary gaps, ties, bursts, unusual text and an inconsistent ledger.

All lines are synthetic test data, and the malformed ones are intentional.
"""

import random

from tests.support import access_line, action_line, at, day

TARGETS = [
    *["/portal/index.jsp"] * 4,
    *["/account/signup.jsp", "/account/welcome.jsp"] * 2,
    *(f"/news/story-{number}.html" for number in range(14)),
    "/news/index.jsp",
    "/news/",
    "/Portal/INDEX.jsp",
    "/shop/item.jsp?id=7",
    "/shop/item.jsp;session=1?to=/a/b",
    "?only=query",
    "*",
    "/café",
    "/café",
    "/ｍ",
    "/\U0001f33f",
    "/tab\there",
    "/line break",
]
EDGE_CASE_ACCESS_LINES = [
    "",
    "   ",
    "\t",
    'one " quote and spaces',
    'h "-" 408 0',
    'h "GET /a/x.jsp" 200 1',
    'h "GET  HTTP/1.1" 400 0',
    'h "GET /a/my page.jsp HTTP/1.1" 200 1',
    'x 5 "GET /both/formats.jsp HTTP/1.1" view',
    access_line() + ' "-" "Agent/5.0 (X11)"',
    access_line() + "\t",
    access_line() + "\u0085",
    access_line() + " ",
    " " + access_line(),
    access_line(size="1234567890123"),
    access_line(size="١٢"),
    access_line(status="007", size="999999999999"),
    access_line().replace("03/Mar", "29/Feb"),
    access_line().replace("03/Mar/2025", "29/Feb/2024"),
    access_line().replace("Mar", "mar"),
    access_line().replace("2025:23", "2025:24"),
    access_line().replace("2025", "2100"),
    access_line().replace("+0000", "+1500"),
    access_line().replace("+0000", "-1459"),
    access_line().replace("+0000", "-0030").replace("- - ", "- someone "),
    access_line().replace("03/Mar/2025:23:00:00 +0000", "01/Jan/1970:00:00:01 +0800"),
]
EDGE_CASE_ACTION_LINES = [
    "",
    "      ",
    "d 1 u p c ",
    "d 1 u p c  x",
    "d 1    register",
    "d x u p c register",
    "d 1.5 u p c register",
    "d \t1 u p c register",
    "d ١ u p c register",
    "d +0 u p c register",
    "d -1 u p c register",
    "d 4102444799999 u p c register",
    "d 4102444800000 u p c register",
    "d 9223372036854775807 u p c view",
    "d -9223372036854775808 u p c register",
    "d 9223372036854775808 u p c register",
    "d 000000000000000000000007 u p c view",
    action_line() + " extra tokens",
    action_line() + "  ",
    action_line("Register"),
    action_line("view", user="", page="", plate=""),
    action_line("share", user="1"),
    " " + action_line(),
    action_line().replace(" ", "\t"),
]
# Gaps in seconds, at and around every threshold that a job uses.
ARRIVAL_GAPS = [0, 0, 0, 0.000001, 0.4, 1, 1, 2, 5]
LONG_ARRIVAL_GAPS = [30, 30.000001, 60, 60.000001, 300, 600, 600.000001]
VISIT_GAPS = [0, 0, 1, 5, 40, 900, 1799, 1800, 1801, 90_000]
EVENT_DELAYS = [0, 0, 0, 2, 35, 35.001, -3, 1800, 3600, 5400, -31_536_000]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    draw = random.Random(seed)
    access_topic = _generate_topic(
        draw, ["web", "web/old=é", ""], _generate_access_record
    )
    action_topic = _generate_topic(
        draw, ["actions", "Actions"], _generate_action_record
    )
    socket_rows = [
        (arrived_at, line.rstrip("\r\n"))
        for *_, arrived_at, _, line in action_topic
        if line is not None
    ]
    return {
        "access_log": _generate_access_log(draw),
        "action_log": _generate_action_log(draw),
        "access_topic": access_topic,
        "action_topic": action_topic,
        "action_socket": draw.choices(socket_rows, k=len(socket_rows)),
        "offset_commits": _generate_ledger(draw, access_topic),
    }


def _generate_access_log(draw):
    entries = [(0, line) for line in EDGE_CASE_ACCESS_LINES * 2]
    for host in range(12):
        seconds = draw.randrange(0, 3600, 5)
        for _ in range(draw.choice([1, 30, 90])):
            seconds += draw.choice(VISIT_GAPS)
            status = draw.choice([200, 200, 399, 400, 404, 599, 600])
            size = draw.choice("-07")
            line = access_line(
                draw.choice(TARGETS), seconds, f"host{host}", status, size
            )
            entries.append((seconds // 86_400 + draw.choice([0, 0, 0, 3]), line))
    entries += [
        (0, access_line(draw.choice(TARGETS), draw.choice([4, 5, 14])))
        for _ in range(300)
    ]
    ids = draw.sample(range(-(10**6), 10**6), len(entries))
    return [
        (id_, draw.choice("ab"), day(day_index), line)
        for id_, (day_index, line) in zip(ids, entries)
    ]


def _generate_action_log(draw):
    times = [draw.randrange(20 * 86_400) for _ in range(500)]
    entries = [
        (seconds // 86_400, _generate_action_line(draw, seconds)) for seconds in times
    ]
    entries += [(1, line) for line in EDGE_CASE_ACTION_LINES] + entries[:40]
    return [
        (line_id, day(day_index), line)
        for line_id, (day_index, line) in enumerate(entries)
    ]


def _generate_action_line(draw, seconds):
    if draw.random() < 0.4:
        return action_line("register", seconds)
    user = draw.choice(["1", "1", "1", "null", *map(str, range(2, 12))])
    plate = draw.choice(["pets", "pets", "Pets", "maps", "null"])
    return action_line("view", seconds, user, str(draw.randrange(15)), plate)


def _generate_access_record(draw, seconds):
    if draw.random() < 0.15:
        return draw.choice(
            [None, access_line() + "\r\n", '"a /x\ny b"', *EDGE_CASE_ACCESS_LINES]
        )
    return access_line(draw.choice(TARGETS), seconds)


def _generate_action_record(draw, seconds):
    if draw.random() < 0.15:
        return draw.choice(
            [None, action_line() + "\r", action_line() + "\n", *EDGE_CASE_ACTION_LINES]
        )
    if draw.random() < 0.3:
        return action_line()
    return _generate_action_line(draw, seconds - draw.choice(EVENT_DELAYS))


def _generate_topic(draw, topics, make_line):
    """Generate topic records: the first and last are malformed, and a line repeats after a long gap."""
    offsets = {
        (topic, partition): draw.choice([0, 2**40])
        for topic in topics
        for partition in (0, 1)
    }
    rows, seconds = [], 0
    key, line = (topics[0], 0), ""
    for step in range(700):
        if step in (1, 699):
            seconds, line = seconds + 45, ""
        elif step and draw.random() < 0.04:
            seconds += draw.choice(LONG_ARRIVAL_GAPS)
        elif step:
            seconds += draw.choice(ARRIVAL_GAPS)
            seconds = -(-seconds // 5) * 5 if draw.random() < 0.05 else seconds
            key = draw.choice([key, key, *offsets])
            line = make_line(draw, seconds)
        offsets[key] += draw.choice([1, 1, 1, 2, 70]) if step % 97 else 10**10
        rows.append((*key, offsets[key], at(seconds), None, line))
    draw.shuffle(rows)
    return rows


def _generate_ledger(draw, topic_rows):
    partitions = sorted({row[:2] for row in topic_rows})
    rows = [
        ("page_totals", "retired", 0, 1, 0, 10**12),
        ("idle", "retired", 0, 1, 5, 5),
    ]
    for index, key in enumerate(partitions):
        offsets = sorted(row[2] for row in topic_rows if row[:2] == key)
        first, end = offsets[0], offsets[-1] + 1
        rows.append(
            ("edges", *key, 0, first - 9, [first - 1, first, end, end + 1][index % 4])
        )
        for group in ("page_totals", "Page_totals") if index else ():
            bounds = sorted(draw.choices(offsets[: len(offsets) * 2 // 3], k=9))
            for batch_id, (low, high) in enumerate(zip(bounds, bounds[1:])):
                rows += [(group, *key, batch_id, low, high)] * draw.choice(
                    [0, 1, 1, 1, 2]
                )
            rows += [
                (group, *key, draw.randrange(8), *draw.choices(bounds, k=2))
                for _ in range(3)
            ]
    return rows

"""Generate small, randomized edge-case data for every table. All names, numbers and contacts are synthetic.

Values are drawn from tiny ranges, so ties, duplicates and conflicts are common. Nullable columns are often null,
ids exceed 32 bits, timestamps span New Year and a daylight-saving gap, and the log is skewed so that one learner
accounts for a third of it.
"""

import random
from datetime import datetime, timedelta

HUGE_ID = 2**53 + 1
USERS = [*range(1, 19), -4, 0, HUGE_ID]
COURSES = [0, 1, 2, 3]
CLASSES = {0: 0, 10: 1, 11: 1, 20: 2, 30: 3, HUGE_ID: 2}
ACTIVITIES = [0, *range(101, 111), HUGE_ID]
ACTIVITY_TYPES = [
    "video",
    "video",
    "assignment",
    "assignment",
    "discussion",
    "page",
    "Video",
    "assignment ",
    "",
    None,
]
USER_NAMES = [
    "ann",
    "Ann",
    "ann ",
    " ann",
    "bo",
    "cy",
    "di",
    "ed",
    "O'Neil",
    "李雷",
    "",
    " ",
    None,
]
REAL_NAMES = [
    "李雷",
    "李　雷",
    "Zoë",
    "Zoë",
    "ZOË ",
    "Ｚｏë",
    "Sam",
    "sam",
    "",
    " ",
    None,
]
TITLES = [
    "A",
    "B",
    "b",
    "B ",
    'say "hi",\nthen\tgo \\',
    "_x0041_ <&>\r\n",
    "～",
    "\U0001f600",
    "",
    None,
]
ANSWERS = [
    "same",
    "different",
    "better",
    "close",
    "none",
    "Same",
    "close ",
    "",
    "  ",
    "\t",
    None,
]
TEXTS = ["<p>first</p>", "<p>" + "long " * 3000 + "</p>", " ", "", None]
START_TIMES = [
    datetime(2020, 12, 27, 23),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2),
    datetime(2021, 11, 30, 23),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def weighted_pick(rare, default, probability: float = 0.1):
        return rare if rng.random() < probability else default

    def make_timestamp_ntz() -> datetime:
        offset = timedelta(
            weeks=pick([0, 0, 1, 2, 4]), minutes=pick([0, 0, 1, 30, 31, 60, 480])
        )
        return (
            pick(START_TIMES)
            + offset
            + timedelta(microseconds=pick([0, 0, 0, 1000, 999_999]))
        )

    def make_epoch_millis() -> int:
        return (make_timestamp_ntz() - datetime(1970, 1, 1, pick([0, 8]))) // timedelta(
            milliseconds=1
        )

    def make_visit() -> tuple:
        user, class_id = weighted_pick(
            (1, 10), (pick(USERS), pick(list(CLASSES))), probability=1 / 3
        )
        course = weighted_pick(pick(COURSES), CLASSES[class_id], probability=0.03)
        activity = pick(ACTIVITIES)
        return (
            user,
            course,
            "undefined" if course == 3 else pick([*TITLES, "undefined"]),
            weighted_pick(None, class_id),
            pick(TITLES),
            activity,
            (
                "[object Object]"
                if activity == 110
                else weighted_pick(
                    pick([*TITLES, "[object Object]"]), "A", probability=0.4
                )
            ),
            weighted_pick(
                pick(ACTIVITY_TYPES), ACTIVITY_TYPES[activity % 6], probability=0.3
            ),
            weighted_pick(None, make_epoch_millis()),
            pick(
                [
                    None,
                    -7,
                    0,
                    5,
                    6,
                    60,
                    60,
                    299,
                    300,
                    301,
                    600,
                    900,
                    1800,
                    2700,
                    9000,
                    200_000,
                ]
            ),
        )

    def make_user(user: int) -> tuple:
        phone = weighted_pick(
            pick(["010", " 010", "10", "nan", "", None]), f"0{user}", probability=0.3
        )
        ssid = weighted_pick(
            pick(["007", "7", "010", " ", "", None]), f"S{user}", probability=0.3
        )
        email = weighted_pick(
            pick(["a@example.org", "A@Example.org ", "", None]),
            f"{user}@example.org",
            probability=0.3,
        )
        return (
            user,
            pick(USER_NAMES),
            phone,
            ssid,
            pick(REAL_NAMES),
            email,
            pick(["2020-05-13 05:26:11", "", None]),
        )

    def make_work_key() -> tuple:
        return (
            pick([*USERS, 99]),
            weighted_pick(10, pick([*CLASSES, 99]), probability=0.3),
            pick([*ACTIVITIES, 999]),
        )

    def make_attachment() -> str | None:
        return pick(["a.py", "A.py", "b.py", "x" * 5000, "", None])

    def make_post(post_id: int) -> tuple:
        form = pick(["self_check", "self_check", "self_check", "solution"])
        _, class_id, activity = make_work_key()
        foreign_keys = weighted_pick(None, class_id), weighted_pick(
            None, activity if form == "self_check" else activity // 2 * 2
        )
        return (
            post_id,
            form,
            pick(USER_NAMES),
            *foreign_keys,
            pick(ANSWERS),
            pick(TEXTS),
            make_timestamp_ntz(),
        )

    def make_student_work(key: tuple) -> tuple:
        timestamps = [weighted_pick(None, make_timestamp_ntz()) for _ in range(2)]
        return (
            *key,
            make_attachment(),
            pick(TEXTS),
            timestamps[0],
            pick(ANSWERS),
            timestamps[1],
        )

    def add_duplicates(records: list[tuple]) -> list[tuple]:
        records = records + rng.choices(records, k=len(records) // 5)
        return rng.sample(records, len(records))

    users = [make_user(user) for user in USERS[2:]]
    works = [
        make_student_work(key) for key in sorted({make_work_key() for _ in range(300)})
    ]
    activity_keys = sorted({(pick(COURSES[1:]), pick(ACTIVITIES)) for _ in range(40)})
    return {
        "access_log": add_duplicates([make_visit() for _ in range(700)]),
        "users_export": add_duplicates(
            [make_user(pick(USERS[:12])) for _ in range(20)] + users[-4:]
        ),
        "submissions_export": add_duplicates(
            [
                (
                    *make_work_key(),
                    make_attachment(),
                    weighted_pick(None, make_timestamp_ntz()),
                )
                for _ in range(300)
            ]
            + [
                (pick(USERS), None, 101, make_attachment(), make_timestamp_ntz())
                for _ in range(10)
            ]
            + [(*work[:4], work[5]) for work in works[::4]]
        ),
        "form_posts": add_duplicates([make_post(post_id) for post_id in range(600)]),
        "video_lengths": add_duplicates(
            [
                (pick([*ACTIVITIES, None]), pick([0, 120, 600, 601, None]))
                for _ in range(14)
            ]
        ),
        "syllabus": add_duplicates(
            [
                (
                    pick(COURSES[:3]),
                    pick([-1, 0, 1, 4, 10, 11, None]),
                    pick([*ACTIVITIES, 999, None]),
                )
                for _ in range(45)
            ]
        ),
        "roster": add_duplicates(
            [
                (
                    pick(list(CLASSES)),
                    pick(["007", "S5", "S6", "X", "", None]),
                    pick(REAL_NAMES),
                )
                for _ in range(90)
            ]
        ),
        "users": users,
        "user_roles": add_duplicates(
            [
                (pick(USERS), pick(["Admin", "admin", "Admin ", "Student", None]))
                for _ in range(30)
            ]
        ),
        "activities": [
            (
                *key,
                pick(TITLES),
                weighted_pick(pick(ACTIVITY_TYPES), "assignment", probability=0.4),
            )
            for key in activity_keys
        ],
        "student_works": works,
        "solutions": [
            (3 * index - 5, pick([*ACTIVITIES[:9], 999, None]), pick(TEXTS))
            for index in range(16)
        ],
    }

"""Table schemas and key columns."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INTEGER = LongType()
_TEXT = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()

# A learner is one user in one class of one course; a work is a user's submission for one activity.
LEARNER_KEY = ("course_id", "class_id", "user_id")
WORK_KEY = ("user_id", "class_id", "activity_id")
ACTIVITY_KEY = ("course_id", "activity_id")
CLASS_KEY = ("course_id", "class_id")
CLASS_USER_KEY = ("class_id", "user_id")


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCESS_LOG = _table(
    user_id=_INTEGER,
    course_id=_INTEGER,
    course_name=_TEXT,
    class_id=_INTEGER,
    class_name=_TEXT,
    activity_id=_INTEGER,
    activity_name=_TEXT,
    activity_type=_TEXT,
    entered_ms=_INTEGER,
    duration_s=_INTEGER,
)
SUBMISSIONS = _table(
    user_id=_INTEGER,
    class_id=_INTEGER,
    activity_id=_INTEGER,
    attachment=_TEXT,
    submit_time=_TIMESTAMP_NTZ,
)
VIDEO_LENGTHS = _table(activity_id=_INTEGER, length_s=_INTEGER)
SYLLABUS = _table(course_id=_INTEGER, unit=_INTEGER, activity_id=_INTEGER)
ROSTER = _table(class_id=_INTEGER, student_no=_TEXT, real_name=_TEXT)
FORM_POSTS = _table(
    post_id=_INTEGER,
    form_name=_TEXT,
    user_name=_TEXT,
    class_id=_INTEGER,
    activity_id=_INTEGER,
    choice=_TEXT,
    post_text=_TEXT,
    posted_at=_TIMESTAMP_NTZ,
)

USERS = _table(
    user_id=_INTEGER,
    user_name=_TEXT,
    phone=_TEXT,
    ssid=_TEXT,
    real_name=_TEXT,
    email=_TEXT,
    register_time=_TEXT,
)
USER_ROLES = _table(user_id=_INTEGER, role_name=_TEXT)
COURSES = _table(course_id=_INTEGER, course_name=_TEXT)
ACTIVITIES = _table(
    course_id=_INTEGER, activity_id=_INTEGER, activity_name=_TEXT, activity_type=_TEXT
)
CLASSES = _table(class_id=_INTEGER, course_id=_INTEGER, class_name=_TEXT)
ENROLLMENT = _table(class_id=_INTEGER, user_id=_INTEGER)
STUDENT_WORKS = _table(
    user_id=_INTEGER,
    class_id=_INTEGER,
    activity_id=_INTEGER,
    attachment=_TEXT,
    content_text=_TEXT,
    submit_time=_TIMESTAMP_NTZ,
    self_check=_TEXT,
    self_check_time=_TIMESTAMP_NTZ,
)
SOLUTIONS = _table(solution_id=_INTEGER, activity_id=_INTEGER, post_text=_TEXT)
REJECTED_SUBMISSIONS = StructType([*SUBMISSIONS, StructField("reason", _TEXT)])
MEDAL_AWARDS = _table(
    course_id=_INTEGER,
    class_id=_INTEGER,
    user_id=_INTEGER,
    category=_TEXT,
    medal_no=IntegerType(),
    batch_no=_INTEGER,
)

TABLES = {
    # Platform exports.
    "access_log": ACCESS_LOG,
    "users_export": USERS,
    "submissions_export": SUBMISSIONS,
    "form_posts": FORM_POSTS,
    # Reference data maintained manually by teachers and the registrar.
    "video_lengths": VIDEO_LENGTHS,
    "syllabus": SYLLABUS,
    "roster": ROSTER,
    # Stored tables.
    "users": USERS,
    "user_roles": USER_ROLES,
    "courses": COURSES,
    "activities": ACTIVITIES,
    "classes": CLASSES,
    "enrollment": ENROLLMENT,
    "student_works": STUDENT_WORKS,
    "solutions": SOLUTIONS,
    "rejected_submissions": REJECTED_SUBMISSIONS,
}

# Primary key of each table that the jobs merge into.
KEYS = {
    "users": ("user_id",),
    "courses": ("course_id",),
    "activities": ACTIVITY_KEY,
    "classes": ("class_id",),
    "enrollment": CLASS_USER_KEY,
    "student_works": WORK_KEY,
    "solutions": ("solution_id",),
}

"""Small builders for hand-made test tables with the stored schemas."""

from meetinghouse import schemas


def frame(spark, name_or_schema, rows):
    schema = schemas.TABLES.get(name_or_schema, name_or_schema)
    return spark.createDataFrame(rows, schema)


def event(event_id, title="Fair", category="upcoming", date="2024-01-20", publish="2024-01-01",
          cutoff=None, limit=None, file_path="uploads/e.jpg", extra=None, uploaded_at=None,
          description="d", time="10:00"):
    return (event_id, title, description, file_path, category, uploaded_at, date, time, publish,
            cutoff, limit, extra)


def reg(rid, event_id, email="a@example.org", people=1, name="Ann", phone="0400000001"):
    return (rid, event_id, name, email, phone, people, people, 0)


# Names, emails, phones and passwords in these tests are made up for the tests.
def member(uid, email="a@example.org", name="Ann", phone="0400000001", password="x"):
    return (uid, name, email, password, phone)

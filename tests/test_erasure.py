"""Which rows mention a user."""

from cartwright.operators import erasure
from cartwright.session import work_folder
from cartwright.sources.versioned import VersionedTable


def test_ids_are_found_in_any_column_but_not_within_longer_words(spark):
    # made-up rows: ids in session ids, in bytes that are no text, next to letters, and within longer ids
    rows = [(1, "session-user-7-3", None), (2, None, b"\xff\xc3user-7\xe2"), (3, "user-70 auser-7 user-7b", b""), (4, "User-7", b"{}"),
            (5, "user-8,user-7", None), (6, None, None), (7, "é", b"user-"), (8, "ü-user-8", b"user-9")]
    store = VersionedTable(spark, f"{work_folder(spark, 'test-erasure')}/rows")
    store.replace(spark.createDataFrame(rows, "id int, text string, `raw.value` binary"))
    requests = spark.createDataFrame([("user-7",), ("user-7",), ("user-9",), ("user-1",)], "user_id string")
    assert erasure.erase_users(spark, {"rows": store}, requests).first()[:] == ("rows", 8, 4, 2)
    assert sorted(row["id"] for row in store.read().collect()) == [3, 4, 6, 7]
    version = store.current_version()
    assert erasure.erase_users(spark, {"rows": store}, requests).first()[:] == ("rows", 4, 0, 0)
    assert store.current_version() == version  # nothing to erase, nothing written

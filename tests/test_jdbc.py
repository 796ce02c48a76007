"""What of a loaded batch goes to a relational warehouse; no database is used."""

from finishline.sources.jdbc import added_rows


def test_refreshed_rows_are_not_sent(spark):
    state = spark.createDataFrame([(1, "Acre", "AC"), (9, "Bahia", "BA")], "id bigint, name string, abbreviation string")
    event = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, slug string")
    stored = {"state": spark.createDataFrame([(1,), (2,)], "id bigint")}
    sent = added_rows({"state": state, "event": event}, stored)
    assert [r.abbreviation for r in sent["state"].collect()] == ["BA"] and sent["event"].count() == 2

from streamlearn.storage.journal import BatchJournal
from tests.compare import assert_rows


def lines(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "7L AS batch_id", "true AS is_training", "string(NULL) AS reason"
    )


def test_batch_with_late_rows_shuffles_only_for_duplicate_keys(spark, folder, capsys):
    journal = BatchJournal(folder, lines(spark, 0, 0).schema, ["id"])
    journal.add(lines(spark, 0, 3), part=0)
    journal.add(lines(spark, 3, 5), part=1)
    training_df = journal.training_rows({7: -1})
    training_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows(training_df.select("id"), [(n,) for n in range(5)])

    journal.add(lines(spark, 4, 6), part=2)
    assert_rows(journal.training_rows({7: -1}).select("id"), [(n,) for n in range(6)])

"""Dictionary ids of fields with few and with many values."""

from featurecraft.plans import clicks


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_fields_of_many_values_are_shuffled_to_the_dictionary(spark, monkeypatch):
    fields = clicks.IMPRESSION_FIELDS
    df = spark.createDataFrame([(str(i), i % 2, *["x"] * (len(fields) - 1), str(i % 7)) for i in range(20)],
                               ", ".join(["id string", "click int", *[f"{c} string" for c in fields]]))
    dictionary = clicks.fit_feature_dictionary(df.where("id < 5"))

    def ids():
        out = clicks.apply_feature_dictionary(df, dictionary)
        return plan(out), {r.id: r.features for r in out.collect()}

    monkeypatch.setattr(clicks, "FEW_VALUES", 3)
    how, found = ids()
    assert "BroadcastHashJoin" in how
    last = len(fields) - 1
    assert all(f == [*range(last), *([last + int(i) % 7] if int(i) % 7 < 5 else [])] for i, f in found.items())
    monkeypatch.setattr(clicks, "FEW_VALUES", 100)
    assert ids()[1] == found

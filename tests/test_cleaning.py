"""Names and contact data in one form.  All values are made up."""

from lakeprep.functions.cleaning import clean_email, clean_name, clean_phone


def test_clean_values(spark):
    cases = [
        (clean_name, "Reis,  João ", "João Reis"), (clean_name, "Ana\n\tLima", "Ana Lima"), (clean_name, "a, b, c", "a, b, c"), (clean_name, " , ", None),
        (clean_name, None, None), (clean_email, " Ana at X.org ", "ana@x.org"), (clean_email, "  ", None), (clean_phone, "+55 (11) 9-87", "11987"),
        (clean_phone, "55 11", "5511"), (clean_phone, "+55", None), (clean_phone, "٣", None),
    ]
    for clean, value, expected in cases:
        row = spark.createDataFrame([(value,)], "v string").select(clean("v").alias("v")).first()
        assert row["v"] == expected, (clean.__name__, value)

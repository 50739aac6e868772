"""Links proposed from learned weights, judged by a later delivery."""

from pyspark.sql import functions as F

from rosterlink.jobs import rescue as jobs
from rosterlink.plans import rescue
from rosterlink.sources.snapshots import load_output
from tests.reference import data_root


def test_most_lines_get_the_right_entry_and_the_model_can_be_reused(spark):
    proposed = jobs.learned_link_rescue(spark, data_root("sf0.01"))
    quality = load_output(spark, "learned_link_rescue", "quality").first()
    assert quality.judged >= 10 and quality.share_found >= 0.8 and quality.share_right >= 0.9
    assert proposed.filter("(probability is null) <> (nr_cpf_candidato is null) or probability < 0.5").count() == 0
    model = load_output(spark, "learned_link_rescue", "model")
    again = jobs.learned_link_rescue(spark, data_root("sf0.01"), model)
    assert again.count() == proposed.count() and again.exceptAll(proposed).count() == 0


def test_namesakes_share_the_probability(spark):
    # made-up entries: two people of one name, told apart by their ballot names only
    entries = spark.createDataFrame(
        [("1", "ana", "ana a", "10", "P", "o", "s"), ("2", "ana", "ana b", "11", "P", "o", "s")],
        "nr_cpf_candidato string, name_key string, ballot_key string, number string, party_id string, office string, state_key string")
    lines = spark.createDataFrame(
        [(1, "ana", None, None, "P", "o", "s"), (2, "anna", "ana b", None, "P", "o", "s"), (3, None, "ana a", "10", "P", "o", "s")],
        "row_id long, name_key string, ballot_key string, number string, party_id string, office string, state_key string")
    weights = spark.createDataFrame([(rescue.INTERCEPT, 1.0), *[
        (name, 4.0 * (name == "ballot_key equal") - 4.0 * (name == "ballot_key different")) for name in rescue.features()]],
        "feature string, weight double")
    got = {r.row_id: r.nr_cpf_candidato for r in rescue.propose_links(lines, entries, weights).collect()}
    assert got == {1: None, 2: "2", 3: None}
    assert rescue.propose_links(lines.filter(F.lit(False)), entries, weights).count() == 0

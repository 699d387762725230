"""Tests for the field path classifier on held-out labels and attribute clustering on known synonyms."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from lakecensus.operators.concepts import cluster_attributes
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.learning import PathModel
from lakecensus.plans.lookalikes import attribute_concept_clusters
from lakecensus.plans.reviews import learned_field_classifier, learned_review_queue
from lakecensus.plans.shared_sql import CURRENT_FIELDS, IS_CONTAINER, is_personal
from lakecensus.plans.tables import read_reviews
from tests.support import assert_matches_sql, assert_same_rows, load_table


def area_under_roc(labels_and_scores):
    scores_pdf = pd.DataFrame(labels_and_scores, columns=["verdict", "score"]).dropna()
    is_positive = scores_pdf.verdict.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores_pdf.score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_classifier_auc_on_held_out_reviews(spark, medium_lake, tmp_path):
    scored_df = learned_field_classifier(spark, medium_lake, str(tmp_path))
    holdout_sql = """
        SELECT review_id, field_path, is_personal
        FROM field_reviews WHERE reviewed_at >= '2025-04-01'"""
    assert_matches_sql(scored_df.drop("score", "predicted"), medium_lake, holdout_sql)
    rows = scored_df.collect()
    assert area_under_roc([(row.is_personal, row.score) for row in rows]) >= 0.9
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert len({(row.field_path, row.score) for row in rows}) == len(
        {r.field_path for r in rows}
    )

    edge_case_paths = [[""], ["."], [".氏名"], [".never.seenBefore"]]
    unseen_df = constant_frame(spark, edge_case_paths, field_path="string")
    scores = PathModel.load(str(tmp_path / "model")).score(unseen_df).collect()
    assert all(0 <= row.score <= 1 for row in scores)


def test_held_out_labels_do_not_leak_into_scores(spark, small_lake, tmp_path):
    flipped_label = expr("if(reviewed_at < '2025-04-01', is_personal, NOT is_personal)")
    flipped_df = read_reviews(spark, small_lake).withColumn(
        "is_personal", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "field_reviews.parquet"))
    lakes = small_lake, str(tmp_path)
    assert_same_rows(
        *(learned_field_classifier(spark, lake).drop("is_personal") for lake in lakes)
    )


@pytest.mark.parametrize("verdicts", [[], [None], [True, True, None]])
def test_model_trained_without_both_classes_returns_neutral_score(
    spark, tmp_path, verdicts
):
    rows = [(".dob", label) for label in verdicts]
    reviews_df = constant_frame(spark, rows, field_path="string", is_personal="boolean")
    PathModel.train(reviews_df).save(path := str(tmp_path / "model"))
    assert (
        PathModel.load(path)
        .score(spark.sql("SELECT '.dob' AS field_path"))
        .first()
        .score
        == 0.5
    )


def test_review_queue(spark, medium_lake, tmp_path):
    scored_df = learned_review_queue(spark, medium_lake, str(tmp_path))
    expected_sql = f"""
        WITH {CURRENT_FIELDS}
        SELECT field_path, count(DISTINCT dataset_id) AS datasets,
               field_path IN (SELECT field_path FROM field_reviews WHERE is_personal IS NOT NULL)
                   AS reviewed,
               {is_personal()} AS rule_hit
        FROM current_fields WHERE NOT {IS_CONTAINER} GROUP BY field_path"""
    assert_matches_sql(scored_df.drop("score", "queued"), medium_lake, expected_sql)

    rows = scored_df.collect()
    scores = {row.field_path: row.score for row in rows}
    reviews = load_table(medium_lake, "field_reviews")[1]
    assert (
        area_under_roc(
            [(r["is_personal"], scores.get(r["field_path"])) for r in reviews]
        )
        >= 0.9
    )
    expected_queue = [
        row
        for row in rows
        if row.score >= 0.5 and not row.reviewed and not row.rule_hit
    ]
    assert expected_queue and expected_queue == [row for row in rows if row.queued]
    written_df = spark.read.parquet(str(tmp_path / "queue")).select(
        "field_path", "score"
    )
    assert_same_rows(
        written_df, [(row.field_path, row.score) for row in expected_queue]
    )


def test_clusters_synthetic_fields_by_concept(spark):
    # The names, addresses and numbers are synthetic test data.
    surnames = ["Lee", "Kim", "Roe", "Poe"]
    given_names = ["Ana", "Bo", "Cy", "Di"]
    samples = {
        ".lastName": surnames,
        ".guest.OLD_LAST_NAME_2": surnames[:1],
        ".familyName": surnames[1:],
        ".firstName": given_names,
        ".phoneNumber": ["+999 111", "+999 222", "+999 333"],
        ".altPhoneNumber": [None],
        ".phone.number": [""],
        ".msisdn": ["+999 444", "+999 555"],
        ".birthDate": ["1980-01-01", "1990-01-01"],
        "DATE_OF_BIRTH": [None],
        ".flightDate": ["1980-01-01", "1990-01-01"],
        ".byCard.C1234567": ["x"],
        ".42": ["x"],
        ".guest.": ["x"],
    }
    rows = [
        (n, path, value)
        for path, values in samples.items()
        for n, value in enumerate(values)
    ]
    catalog_df = constant_frame(
        spark, rows, dataset_id="long", field_path="string", sample_data="string"
    )
    concepts_df = cluster_attributes(
        catalog_df.selectExpr("*", "'StringType' AS data_type")
    )
    assert_same_rows(
        concepts_df.select("term", "context", "concept"),
        [
            ("lastname", "", "last name"),
            ("oldlastname2", "", "last name"),
            ("familyname", "", "last name"),
            ("firstname", "", "first name"),
            ("phonenumber", "", "phone number"),
            ("altphonenumber", "", "phone number"),
            ("number", "phone", "phone number"),
            ("msisdn", "", "phone number"),
            ("birthdate", "", "birth date"),
            ("dateofbirth", "", "birth date"),
            ("flightdate", "", "flight date"),
            ("42", "", "42"),
        ],
    )


# Each list holds the synonyms for one distinct concept.
CONCEPTS = [
    ["surname", "lastname"],
    ["firstname", "prénom"],
    ["email", "mailaddr", "emailaddress"],
    ["msisdn", "mobile", "phonenumber", "contactnum"],
    ["birthdate", "dateofbirth", "dob"],
    *(
        [term]
        for term in ("origin", "destination", "flightnumber", "emailsent", "flightdate")
    ),
    *(
        [term]
        for term in ("middlename", "nickname", "fullname", "nextofkin", "cardholder")
    ),
    *([term] for term in ("passportnumber", "deviceid", "taxid", "nationalid")),
    *([term] for term in ("mainid", "prevnum", "srcnumber")),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_lake_fields_by_concept(spark, medium_lake, scale):
    clusters_df = attribute_concept_clusters(
        spark, str(Path(medium_lake).with_name(scale))
    )
    rows_by_term = {
        row.term: row for row in clusters_df.where("context = ''").collect()
    }
    expected_groups = [
        group for group in CONCEPTS if len(group) > 1 or group[0] in rows_by_term
    ]
    concepts_per_group = [
        {rows_by_term[term].concept for term in group} for group in expected_groups
    ]
    assert [concepts for concepts in concepts_per_group if len(concepts) > 1] == []
    assert len(set.union(*concepts_per_group)) == len(expected_groups) >= 19
    # The catalog cannot distinguish given names from middle names, so both need data steward review.
    assert all(
        rows_by_term[t].shares_values_with == "first name"
        for t in ("givenname", "middlename")
    )
    # Non-English field names match only by sample values, and the smaller lake has too few of them.
    assert (
        scale == "sf0.01"
        or rows_by_term["фамилия"].concept == rows_by_term["lastname"].concept
    )

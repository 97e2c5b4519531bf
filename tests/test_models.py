"""Tests for the models on held-out data and with little or no training data."""

import random
import re
from collections import Counter, defaultdict
from itertools import islice

import pytest

from tests.support import (
    MARCH_1_MS,
    change,
    changes,
    frame,
    collect_sorted_rows,
    select_rows,
)
from tillhouse.functions.times import DAY_MS
from tillhouse.models import comment_rating, order_cancel
from tillhouse.models.recommendations import PRIOR_USERS, recommend
from tillhouse.queries.comments import comment_rating_model
from tillhouse.queries.sales import order_cancel_model
from tillhouse.queries.traffic import sku_recommendations
from tillhouse.queries.workspace import TRAINING_CUTOFF_MS
from tillhouse.storage import stage

COMMENT_SCHEMA = "id string, appraise string, ts_ms bigint, comment_txt string"


def test_rating_model_beats_majority_class_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    comments_sql = "-- uses: comment_fact\nSELECT id, appraise, ts_ms FROM comment_fact WHERE comment_txt != ''"
    comments = select_rows(data_dir, comments_sql)
    [(majority_rating, _)] = Counter(
        rating for _, rating, ts in comments if ts < TRAINING_CUTOFF_MS
    ).most_common(1)
    scored_pdf = comment_rating_model(spark, str(data_dir)).toPandas()
    assert sorted(zip(scored_pdf.id, scored_pdf.appraise)) == sorted(
        row[:2] for row in comments if row[2] >= TRAINING_CUTOFF_MS
    )
    assert (
        scored_pdf.disagrees == (scored_pdf.predicted_appraise != scored_pdf.appraise)
    ).all()
    assert (
        1 - scored_pdf.disagrees.mean()
        >= (scored_pdf.appraise == majority_rating).mean() + 0.15
    )


@pytest.mark.parametrize(
    ("training_ct", "prediction"), [(0, None), (1, "good"), (2, "bad")]
)
def test_rating_model_trains_only_on_comments_before_cutoff(
    spark, training_ct, prediction
):
    # These comments are synthetic test data.
    training = [("1", "good", 0, "很好用"), ("2", "bad", 0, "太差了")][:training_ct]
    holdout = [
        ("3", "odd", 9, "😀\n太差"),
        ("4", "other", 9, "😀\n太差"),
        ("5", "good", 9, ""),
        ("6", "good", 9, None),
    ]
    scored_df = comment_rating.comment_rating_model(
        frame(spark, COMMENT_SCHEMA, training + holdout), cutoff_ms=9
    )
    disagrees = prediction is not None
    assert collect_sorted_rows(scored_df) == [
        ("3", "odd", prediction, disagrees),
        ("4", "other", prediction, disagrees),
    ]


def test_cancel_model_meets_auc_threshold(spark, data_root):
    scored_pdf = order_cancel_model(spark, str(data_root / "sf0.1")).toPandas()
    positive_scores, negative_scores = (
        scored_pdf.cancel_score[scored_pdf.was_cancelled == flag].to_numpy()
        for flag in (True, False)
    )
    margins = positive_scores[:, None] - negative_scores
    assert (margins > 0).mean() + (margins == 0).mean() / 2 >= 0.75


def test_cancel_model_scores_every_new_order_despite_missing_fields(
    spark, hostile_folder
):
    orders_sql = f"""
        -- uses: changes
        SELECT image['id'] AS order_id, min(ts_ms) FILTER (op = 'c') AS created_ms,
            count(*) FILTER (op = 'u' AND before['order_status'] = '1001' AND after['order_status'] = '1003') > 0
        FROM changes WHERE source_table = 'order_info' AND order_id IS NOT NULL
        GROUP BY order_id HAVING created_ms >= {MARCH_1_MS + DAY_MS}
    """
    scored_rows = collect_sorted_rows(
        order_cancel_model(spark, str(hostile_folder), MARCH_1_MS + DAY_MS)
    )
    assert scored_rows
    assert [row[:3] for row in scored_rows] == sorted(
        select_rows(hostile_folder, orders_sql)
    )
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_changes_after_cutoff_do_not_leak_into_cancel_model(spark):
    def make_order(order_id, ts_ms):
        return change("order_info", "c", ts_ms, id=order_id, total_amount=10 * order_id)

    def make_cancellation(order_id, ts_ms):
        return change(
            "order_info",
            "u",
            ts_ms,
            {"order_status": "1001"},
            id=order_id,
            order_status="1003",
        )

    cutoff = MARCH_1_MS + DAY_MS
    initial_changes = [
        *(make_order(n, MARCH_1_MS) for n in range(6)),
        make_cancellation(2, MARCH_1_MS),
        make_cancellation(5, MARCH_1_MS),
        make_order(9, cutoff),
    ]
    later_changes = [
        make_cancellation(1, cutoff),
        make_cancellation(9, cutoff),
        change("order_detail_coupon", "c", cutoff, id=1, order_id=5),
    ]
    before = order_cancel.order_cancel_model(
        changes(spark, *initial_changes), cutoff
    ).first()
    after = order_cancel.order_cancel_model(
        changes(spark, *initial_changes, *later_changes), cutoff
    ).first()
    assert (before.was_cancelled, after.was_cancelled) == (False, True)
    assert before.cancel_score == pytest.approx(after.cancel_score)


def split_product_views(data_dir) -> tuple[dict, dict]:
    """Split each user's viewed SKUs into those before the training cutoff and those at or after it."""
    views_sql = """
        -- uses: page_views
        SELECT uid, item, ts FROM page_views WHERE page_id = 'good_detail' AND uid IS NOT NULL AND item IS NOT NULL
    """
    training_views = defaultdict(set)
    holdout_views = defaultdict(set)
    for uid, sku, ts in select_rows(data_dir, views_sql):
        (training_views if ts < TRAINING_CUTOFF_MS else holdout_views)[uid].add(sku)
    return training_views, holdout_views


def get_validated_recommendations(
    spark, data_dir, training_views, **options
) -> dict[str, set]:
    recommendations = defaultdict(dict)
    all_skus = set().union(*training_views.values())
    for uid, rank, sku in collect_sorted_rows(
        sku_recommendations(spark, str(data_dir), **options)
    ):
        recommendations[uid][sku] = rank
    assert recommendations.keys() <= training_views.keys()
    for uid, viewed_skus in training_views.items():
        assert list(recommendations[uid].values()) == list(
            range(1, min(10, len(all_skus - viewed_skus)) + 1)
        )
        assert recommendations[uid].keys() <= all_skus - viewed_skus
    return {uid: set(skus) for uid, skus in recommendations.items()}


def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_root):
    training_views, holdout_views = split_product_views(data_root / "sf0.1")
    viewer_counts = Counter(
        sku for viewed_skus in training_views.values() for sku in viewed_skus
    )
    ranking = sorted(viewer_counts, key=lambda sku: (-viewer_counts[sku], sku))
    baseline = {
        uid: set(islice((sku for sku in ranking if sku not in viewed_skus), 10))
        for uid, viewed_skus in training_views.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(skus & holdout_views[uid]) for uid, skus in recommendations.items()
        )

    default_hit_ct = count_hits(
        get_validated_recommendations(spark, data_root / "sf0.1", training_views)
    )
    assert default_hit_ct > 1.2 * count_hits(baseline)
    split_sku_recommendations = get_validated_recommendations(
        spark,
        data_root / "sf0.1",
        training_views,
        viewers_per_factor=viewer_counts[ranking[10]],
    )
    assert count_hits(split_sku_recommendations) > 0.9 * default_hit_ct


def test_recommends_all_candidates_when_fewer_than_top_k(spark, hostile_folder):
    assert any(
        get_validated_recommendations(
            spark, hostile_folder, split_product_views(hostile_folder)[0]
        ).values()
    )


def test_top_k_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.models.recommendations._RANKS_PER_ROW", 4)
    rng = random.Random(1)
    views = {
        f"u{n}": set(rng.sample("abcdefghijklmnopqrst", rng.choice((1, 1, 2, 18))))
        for n in range(PRIOR_USERS)
    }
    clusters = {uid: rng.randrange(12) for uid in views}
    viewer_counts = Counter(
        sku for viewed_skus in views.values() for sku in viewed_skus
    )

    def get_top_skus(uid):
        def score(sku):
            return viewer_counts[sku] + sum(
                sku in viewed_skus
                for other_uid, viewed_skus in views.items()
                if clusters[other_uid] == clusters[uid]
            )

        return sorted(
            viewer_counts.keys() - views[uid], key=lambda sku: (-score(sku), sku)
        )[:3]

    recommendations_df = recommend(
        frame(
            spark,
            "uid string, sku_id string",
            [(uid, sku) for uid, viewed_skus in views.items() for sku in viewed_skus],
        ),
        frame(
            spark,
            "uid string, taste int, seen_ct bigint",
            [(uid, clusters[uid], len(views[uid])) for uid in views],
        ),
        frame(spark, "sku_id string, viewer_ct bigint", viewer_counts.items()),
        count=3,
    )
    assert collect_sorted_rows(recommendations_df) == sorted(
        (uid, n, sku)
        for uid in views
        for n, sku in enumerate(get_top_skus(uid), start=1)
    )


def test_recommendations_do_not_broadcast_tables_that_scale_with_users_or_skus(
    spark, capsys
):
    views_df = stage(
        frame(spark, "uid string, sku_id string", [("u1", "a"), ("u2", "b")])
    )
    users_df = stage(
        frame(
            spark, "uid string, taste int, seen_ct bigint", [("u1", 0, 1), ("u2", 1, 1)]
        )
    )
    skus_df = stage(
        frame(spark, "sku_id string, viewer_ct bigint", [("a", 1), ("b", 1)])
    )
    recommendations_df = recommend(views_df, users_df, skus_df, count=3)
    assert collect_sorted_rows(recommendations_df) == [("u1", 1, "b"), ("u2", 1, "a")]
    recommendations_df.explain()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out)) == {
        "range_id"
    }

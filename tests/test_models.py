"""Tests that compare the models with exact fits and simple baselines on held-out rows."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand, odd_tables
from tests.support import assert_rows, frame, make_order, read_table_rows, to_tuples
from tillsift.errors import UnusableDataError, VerificationError
from tillsift.models import evaluation, least_squares, samples, store
from tillsift.models.amount import AmountModel
from tillsift.models.demand import forecast_demand
from tillsift.models.order_time import fit_shrunken_means
from tillsift.models.preparation import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    fit_preparation,
)
from tillsift.operators import leakage
from tillsift.plans import modelling
from tillsift.plans.inputs import load_cleaned_orders


def column(rows, name):
    return np.array([row[name] for row in rows], dtype=float)


def filter_priced_rows(rows):
    return [row for row in rows if None not in (row["quantity"], row["unit_price"])]


def split_train_test(rows, fold=0):
    rows_by_is_test = by_hand.group_rows(rows, lambda row: row["order_id"] % 5 == fold)
    return rows_by_is_test[False], rows_by_is_test[True]


def list_amounts(rows):
    return column(rows, "quantity") * column(rows, "unit_price")


def product_r2(rows):
    """Return the R² of predicting quantity * unit price, the benchmark for the boosted model."""
    return by_hand.r_squared(list_amounts(rows), column(rows, "amount"))


def fit_least_squares(train):
    """Fit least squares with one-hot categoricals; return numeric slopes and a predict function."""
    levels = sorted(
        {(name, row[name] or "") for row in train for name in CATEGORICAL_FEATURES}
    )

    def build_design_matrix(rows):
        indicators = [
            [(row[name] or "") == value for row in rows] for name, value in levels
        ]
        return np.column_stack(
            [*(column(rows, name) for name in NUMERIC_FEATURES), *indicators]
        )

    x_train = build_design_matrix(train)
    amounts = column(train, "amount")
    centre = x_train.mean(axis=0)
    scale = x_train.std(axis=0)
    weights = (
        np.linalg.lstsq((x_train - centre) / scale, amounts - amounts.mean())[0] / scale
    )
    return (
        weights[:2],
        lambda rows: (build_design_matrix(rows) - centre) @ weights + amounts.mean(),
    )


def quality(predict, rows):
    predictions = predict(rows)
    amounts = column(rows, "amount")
    return by_hand.r_squared(predictions, amounts), float(
        np.abs(predictions - amounts).mean()
    )


def error_ratio_to_naive_forecast(forecast_df):
    ratio_expr = "sum(abs(forecast - actual)) / sum(abs(last_month - actual))"
    return forecast_df.selectExpr(ratio_expr).first()[0]


@pytest.fixture(scope="module")
def contest(spark, odd_dir):
    return evaluation.compare_models(
        samples.split_amount_model_rows(load_cleaned_orders(spark, odd_dir))
    )


def test_linear_model_matches_exact_least_squares_fit(spark, odd_dir, odd_cleaned):
    train, test = split_train_test(filter_priced_rows(odd_cleaned))
    slopes, predict = fit_least_squares(train)
    expected_stats = (
        *slopes.tolist(),
        quality(predict, train)[0],
        *quality(predict, test),
    )
    result_df = modelling.linear_amount_model(spark, odd_dir)
    assert_rows(result_df, [(len(train), len(test), *expected_stats)], 1e-6)


def test_boosted_model_learns_interaction_and_is_deterministic(
    spark, odd_dir, odd_cleaned, contest
):
    _, test = split_train_test(filter_priced_rows(odd_cleaned))
    result_df = modelling.boosted_amount_model(spark, odd_dir)
    rows = result_df.collect()
    assert len(rows) == len(test)
    r2 = by_hand.r_squared(column(rows, "prediction"), column(rows, "amount"))
    assert r2 > product_r2(test) - 0.05
    rerun_df = evaluation.predict(contest.models["boosted"], contest.split.test)
    assert_rows(rerun_df.select(*result_df.columns), rows)


def test_models_share_preprocessing_and_best_is_selected(spark, odd_dir, contest):
    linear, boosted = contest.models.values()
    assert linear.levels is boosted.levels
    assert_rows(
        modelling.model_comparison(spark, odd_dir),
        [
            (name, *contest.figures(name), name == "boosted")
            for name in ("linear", "boosted")
        ],
    )


def test_cross_validation_trains_on_other_four_folds(spark, odd_dir, odd_cleaned):
    fold_results = modelling.cross_validated_models(spark, odd_dir).collect()
    assert len({row[:2] for row in fold_results}) == 10
    for row in fold_results:
        train, test = split_train_test(filter_priced_rows(odd_cleaned), row.fold)
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        if row.model == "linear":
            assert (row.r2, row.mae) == pytest.approx(
                quality(fit_least_squares(train)[1], test), rel=1e-5
            )
        else:
            assert row.r2 > product_r2(test) - 0.05


def test_errors_by_category_aggregate_to_overall_scores(spark, odd_dir, contest):
    errors_df = modelling.model_errors_by_category(spark, odd_dir)
    assert errors_df.where("abs(mean_error) > mae").isEmpty()
    overall_df = errors_df.groupBy("model").agg(
        F.sum("test_rows"), F.expr("sum(mae * test_rows) / sum(test_rows)")
    )
    assert_rows(
        overall_df,
        [(name, x.n_rows, x.mae) for name, x in contest.scores.items()],
        1e-6,
    )


def test_training_error_never_increases_with_more_trees(spark, odd_dir, odd_cleaned):
    _, test = split_train_test(filter_priced_rows(odd_cleaned))
    curve = sorted(modelling.boosting_rounds_curve(spark, odd_dir).collect())
    assert [row.round_no for row in curve] == list(range(1, 31))
    assert (np.diff(column(curve, "train_rmse")) <= 0).all()
    last = curve[-1]
    assert last.test_r2 == pytest.approx(
        1 - last.test_rmse**2 / column(test, "amount").var()
    )
    assert last.test_r2 > product_r2(test) - 0.05


def test_reloaded_model_gives_same_predictions(spark, odd_dir, contest, tmp_path):
    result = modelling.model_save_reload(spark, odd_dir, str(tmp_path)).first()
    best_score = contest.scores["boosted"]
    assert result[:4] == ("boosted", best_score.n_rows, 0, True)
    assert result.size_bytes > 0
    saved_models = {"saved": store.ModelStore(spark, str(tmp_path)).load()}
    reloaded_score = evaluation.score(saved_models, contest.split.test)["saved"]
    assert [result.reloaded_r2, reloaded_score.r2] == pytest.approx([best_score.r2] * 2)


def test_model_is_not_published_if_reloaded_predictions_differ(
    spark, contest, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        AmountModel, "load", lambda spark, folder: contest.models["boosted"]
    )
    model_store = store.ModelStore(spark, str(tmp_path))
    with pytest.raises(VerificationError, match="predicts differently"):
        model_store.save_verified(contest.models["linear"], contest.split.test)
    assert model_store.current() is None


def test_imputed_amounts_are_close_to_list_amounts(spark, data_dir):
    orders = read_table_rows(data_dir, "order_rows")
    _, upper = by_hand.fence(by_hand.finite_amounts(orders))
    scored = modelling.score_missing_amounts(spark, data_dir).collect()
    assert len(scored) == sum(
        row["amount"] is None or math.isnan(row["amount"]) for row in orders
    )
    assert [row for row in scored if row.prediction is not None] == filter_priced_rows(
        scored
    )
    inliers = [
        row
        for row in filter_priced_rows(scored)
        if 0 <= row.quantity * row.unit_price <= upper
    ]
    errors = np.abs(column(inliers, "prediction") - list_amounts(inliers))
    assert errors.sum() < 0.1 * list_amounts(inliers).sum()


def test_edge_case_predictions_are_finite_unless_numeric_feature_is_null(
    spark, contest
):
    orders_df = frame(spark, odd_tables.ORDERS, "order_rows")
    for row in evaluation.with_predictions(
        orders_df.distinct(), contest.models
    ).collect():
        for name in contest.models:
            assert (
                math.isfinite(row[name])
                if filter_priced_rows([row])
                else row[name] is None
            )


def generate_orders(spark, n_rows, amount_expr, **overrides):
    """Generate pseudo-random orders, overriding columns with SQL expressions over `id`."""
    defaults = {
        "order_id": "id",
        "quantity": "1 + pmod(xxhash64(id, 1), 20)",
        "unit_price": "1000 + pmod(xxhash64(id, 2), 9000)",
        "region": "string(pmod(xxhash64(id, 3), 3))",
        "category": "'악기'",
        "payment_method": "'QR'",
    }
    select_exprs = [
        f"{expr} AS {name}" for name, expr in (defaults | overrides).items()
    ]
    return (
        spark.range(n_rows)
        .selectExpr("id", *select_exprs)
        .withColumn("amount", F.expr(f"double({amount_expr})"))
    )


def test_high_cardinality_feature_is_indexed_and_fitted_exactly(spark):
    amount_expr = "quantity * unit_price + 9000 * int(region) + pmod(xxhash64(payment_method), 50000)"
    method_expr = "'m' || if(id % 1000 = 0, -id, id div 4)"
    train_df, test_df = split = samples.split_by_fold(
        generate_orders(spark, 280_000, amount_expr, payment_method=method_expr)
    )
    train_table = train_df.toArrow()
    methods, indices = np.unique(
        train_table["payment_method"].to_numpy(), return_inverse=True
    )
    assert len(methods) == 70_000

    actual = dict(
        to_tuples(
            fit_preparation(train_df)
            .readable(test_df)
            .select("payment_method", "payment_slot")
        )
    )
    index_by_method = {method: index for index, method in enumerate(methods)}
    assert (
        actual == {method: index_by_method.get(method) for method in actual}
        and actual["m-1000"] is None
    )

    def demean_by_method(values):
        return values - (np.bincount(indices, values) / np.bincount(indices))[indices]

    regions = train_table["region"].to_numpy()
    amounts = train_table["amount"].to_numpy()
    features = [
        *(train_table[name].to_numpy() for name in NUMERIC_FEATURES),
        regions == "1",
        regions == "2",
    ]
    design_matrix = np.column_stack([demean_by_method(values) for values in features])
    weights, (squared_error,), *_ = np.linalg.lstsq(
        design_matrix, demean_by_method(amounts)
    )
    r2 = 1 - squared_error / len(amounts) / amounts.var()
    assert evaluation.linear_report(split).first()[2:5] == pytest.approx(
        (*weights[:2], r2), rel=1e-8
    )


def test_linear_fit_raises_if_not_converged(contest, monkeypatch):
    monkeypatch.setattr(least_squares, "MOST_STEPS", 2)
    with pytest.raises(VerificationError, match="did not converge"):
        evaluation.linear_report(contest.split)


def test_boosted_model_learns_alternating_effect_across_200_categories(spark):
    amount_expr = "quantity * unit_price * (1 + int(category) % 2)"
    orders_df = generate_orders(
        spark, 40_000, amount_expr, category="string(100 + id div 7 % 200)"
    )
    assert (
        evaluation.compare_models(samples.split_by_fold(orders_df)).scores["boosted"].r2
        > 0.99
    )


def test_boosted_model_fits_long_tail_of_bulk_orders(spark):
    quantity_expr = "if(id % 101 = 0, 100 + pmod(xxhash64(id), 900), 1 + id % 19)"
    orders_df = generate_orders(
        spark, 200_000, "quantity * unit_price", quantity=quantity_expr
    )
    train_df, test_df = samples.split_by_fold(orders_df)
    bulk_df = test_df.where("quantity >= 100")
    scores = evaluation.score(
        evaluation.fit_models(fit_preparation(train_df), train_df), bulk_df
    )
    assert scores["boosted"].mae < 0.1 * bulk_df.agg(F.avg("amount")).first()[0]


def test_failed_save_keeps_previous_model_current(
    spark, contest, tmp_path, monkeypatch
):
    def fail_after_partial_write(model, folder):
        model.levels.frame.write.parquet(f"{folder}/levels")
        raise OSError("disk full")

    model_store = store.ModelStore(spark, str(tmp_path))
    model_store.save_verified(contest.models["linear"], contest.split.test)
    monkeypatch.setattr(AmountModel, "save", fail_after_partial_write)
    with pytest.raises(OSError, match="disk full"):
        model_store.save_verified(contest.models["boosted"], contest.split.test)
    (saved_score,) = evaluation.score(
        {"saved": model_store.load()}, contest.split.test
    ).values()
    assert saved_score.r2 == pytest.approx(contest.scores["linear"].r2)


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_zero_variance_features_are_scaled_to_zero(spark, n_rows):
    train_df = frame(
        spark, [make_order(1, 1.0, unit_price=2**60 + 7)] * n_rows, "order_rows"
    )
    test_df = frame(
        spark, [make_order(5, 1.0, quantity=9, region="처음")], "order_rows"
    )
    result = fit_preparation(train_df.repartition(3)).readable(test_df).first()
    assert result[-5:] == (0, 0, None, *[0 if n_rows else None] * 2)


@pytest.mark.parametrize(("n_regions", "r2"), [(1, 0), (3, 1)])
def test_models_handle_constant_features(spark, n_regions, r2):
    rows = [
        make_order(n, 100.0 * (n % 3), region=str(n % n_regions)) for n in range(150)
    ]
    scores = evaluation.compare_models(
        samples.split_amount_model_rows(frame(spark, rows, "order_rows"))
    ).scores
    assert [score.r2 for score in scores.values()] == pytest.approx([r2, r2], abs=1e-9)


def test_split_raises_on_too_few_rows(spark):
    with pytest.raises(UnusableDataError, match="not enough data: 99 rows"):
        samples.split_amount_model_rows(
            frame(spark, [make_order(n, 1.0) for n in range(99)], "order_rows")
        )


def test_null_order_id_is_assigned_to_training_set(spark):
    train_df, test_df = samples.split_by_fold(
        frame(spark, [make_order(None, 1.0), make_order(-5, 2.0)], "order_rows")
    )
    assert (train_df.first().amount, test_df.first().amount) == (1, 2)


def test_random_split_is_uniform_and_depends_only_on_order_id(spark, folder):
    split_df = modelling.train_test_split(spark, folder)
    split_by_id = dict(to_tuples(split_df.select("order_id", "split")))
    cleaned_rows = by_hand.clean(read_table_rows(folder, "order_rows"))
    assert split_df.agg(F.sum("n_rows")).first()[0] == len(cleaned_rows)
    for key_fn in (
        lambda x: None,
        lambda x: x["region"],
        lambda x: str(x["order_date"])[:7],
    ):
        for rows in by_hand.group_rows(cleaned_rows, key_fn).values():
            is_test = [
                split_by_id[order_id] == "test"
                for order_id in {row["order_id"] for row in rows}
            ]
            assert abs(np.mean(is_test) - 0.2) <= 2 / math.sqrt(len(is_test))
    id_only_df = (
        split_df.select("order_id")
        .repartition(5)
        .withColumn("split", samples.assign_random_split())
    )
    assert dict(to_tuples(id_only_df)) == split_by_id


def test_fits_with_and_without_interaction_are_exact(spark, odd_dir, odd_cleaned):
    rows = filter_priced_rows(odd_cleaned)
    amounts = column(rows, "amount")

    def fit(*features):
        design_matrix = np.column_stack([*features, np.ones(len(rows))])
        scale = np.abs(design_matrix).max(axis=0)
        weights = np.linalg.lstsq(design_matrix / scale, amounts)[0] / scale
        slopes = [*weights[:-1].tolist(), None][:3]
        return len(rows), *slopes, by_hand.r_squared(design_matrix @ weights, amounts)

    numeric_cols = [column(rows, name) for name in NUMERIC_FEATURES]
    expected = [
        ("additive", *fit(*numeric_cols)),
        ("with_product", *fit(*numeric_cols, list_amounts(rows))),
    ]
    assert_rows(modelling.linear_ceiling_check(spark, odd_dir), expected, 1e-7)


def test_collinear_features_give_null_coefficients(spark):
    rows = [make_order(n, n**1.5, quantity=n, unit_price=7 * n + 3) for n in range(20)]
    result_df = leakage.fit_with_and_without_interaction(
        frame(spark, rows, "order_rows")
    )
    assert_rows(
        result_df, [(name, 20, *[None] * 4) for name in ("additive", "with_product")]
    )


@pytest.mark.usefixtures("either_plan")
def test_order_time_model_is_competitive_with_product_mean_baseline(spark, folder):
    train, test = split_train_test(by_hand.clean(read_table_rows(folder, "order_rows")))
    by_product = by_hand.group_rows(train, lambda row: row["product_name"])
    means = {
        name: column(rows, "amount").mean() for name, rows in by_product.items() if name
    }
    global_mean = column(train, "amount").mean()
    baseline_r2, _ = quality(
        lambda rows: [means.get(x["product_name"], global_mean) for x in rows], test
    )
    scored = modelling.order_time_model(spark, folder).collect()
    assert len(scored) == len(test)
    assert (
        by_hand.r_squared(column(scored, "prediction"), column(scored, "amount"))
        > baseline_r2 - 0.01
    )


def test_order_time_model_needs_neither_quantity_nor_price(spark, odd_dir):
    train_df, test_df = samples.split_by_fold(
        load_cleaned_orders(spark, odd_dir).drop(*NUMERIC_FEATURES)
    )
    expected_df = modelling.order_time_model(spark, odd_dir)
    assert_rows(
        fit_shrunken_means(train_df).predict(test_df).select(*expected_df.columns),
        to_tuples(expected_df),
    )


def test_demand_forecast_beats_naive_forecast(spark, folder):
    cleaned_rows = by_hand.clean(read_table_rows(folder, "order_rows"))
    valid_rows = [
        x
        for x in cleaned_rows
        if x["product_name"] and None not in (x["order_date"], x["quantity"])
    ]

    def sum_demand(rows, month):
        return sum(
            row["quantity"] for row in rows if f"{row['order_date']:%Y-%m}" == month
        )

    forecast_df = modelling.next_month_demand_forecast(spark, folder)
    expected = [
        (name, sum_demand(rows, "2025-05"), sum_demand(rows, "2025-06"))
        for name, rows in by_hand.group_rows(
            valid_rows, lambda row: row["product_name"]
        ).items()
        if min(row["order_date"] for row in rows) < datetime.date(2025, 6, 1)
    ]
    assert_rows(forecast_df.drop("forecast"), expected)
    assert error_ratio_to_naive_forecast(forecast_df) < 1


def test_demand_forecast_is_robust_to_single_month_spike(spark, data_dir):
    cleaned_df = load_cleaned_orders(spark, data_dir)
    best_seller = cleaned_df.agg(F.mode("product_name")).first()[0]
    spike_date = datetime.date(2025, 4, 9)
    spike_order = make_order(
        1, 1.0, product_name=best_seller, quantity=20, order_date=spike_date
    )
    spiked_df = cleaned_df.union(frame(spark, [spike_order] * 17_000, "order_rows"))
    assert (
        error_ratio_to_naive_forecast(
            forecast_demand(spiked_df, datetime.date(2025, 6, 1))
        )
        < 1
    )


def test_demand_forecast_has_no_leakage_from_target_month(spark, odd_dir):
    cleaned_df = load_cleaned_orders(spark, odd_dir)
    month = datetime.date(2025, 3, 1)
    altered_df = cleaned_df.withColumn(
        "quantity", F.expr(f"if(order_date >= '{month}', 999, quantity)")
    )
    before_df, after_df = (
        forecast_demand(df, month).drop("actual") for df in (cleaned_df, altered_df)
    )
    assert_rows(after_df, to_tuples(before_df))
    assert before_df.where("forecast IS NULL OR isnan(forecast)").isEmpty()

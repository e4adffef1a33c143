"""Map each job that can be expressed in SQL to its reference query."""

from halfstar.plans import (
    end_to_end,
    end_to_end_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    fitting,
    fitting_sql,
    holdouts,
    holdouts_sql,
    loading,
    loading_sql,
    releasing,
    releasing_sql,
    screening,
    screening_sql,
    serving,
    serving_sql,
    tuning,
    tuning_sql,
    uncertainty,
    uncertainty_sql,
    upkeep,
    upkeep_sql,
    warehouse,
    warehouse_sql,
)
from halfstar.streaming import feed, feed_sql

SQL_BY_FUNCTION = {
    loading.parse_ratings: loading_sql.PARSE_RATINGS_SQL,
    loading.parse_movies: loading_sql.PARSE_MOVIES_SQL,
    loading.enrich_ratings: loading_sql.ENRICH_RATINGS_SQL,
    upkeep.append_new_ratings: upkeep_sql.APPEND_NEW_RATINGS_SQL,
    upkeep.upsert_current_ratings: upkeep_sql.UPSERT_CURRENT_RATINGS_SQL,
    upkeep.merge_movie_catalogue: upkeep_sql.MERGE_MOVIE_CATALOGUE_SQL,
    exploration.table_summary: exploration_sql.TABLE_SUMMARY_SQL,
    exploration.ratings_quality_audit: exploration_sql.RATINGS_QUALITY_AUDIT_SQL,
    exploration.rating_histogram: exploration_sql.RATING_HISTOGRAM_SQL,
    exploration.movie_profile: exploration_sql.MOVIE_PROFILE_SQL,
    exploration.user_profile: exploration_sql.USER_PROFILE_SQL,
    exploration.genre_profile: exploration_sql.GENRE_PROFILE_SQL,
    exploration.year_profile: exploration_sql.YEAR_PROFILE_SQL,
    exploration.genre_label_profile: exploration_sql.GENRE_LABEL_PROFILE_SQL,
    exploration.release_year_profile: exploration_sql.RELEASE_YEAR_PROFILE_SQL,
    exploration.genre_year_totals: exploration_sql.GENRE_YEAR_TOTALS_SQL,
    exploration.activity_distribution: exploration_sql.ACTIVITY_DISTRIBUTION_SQL,
    holdouts.stratified_split: holdouts_sql.STRATIFIED_SPLIT_SQL,
    holdouts.warm_holdout: holdouts_sql.WARM_HOLDOUT_SQL,
    holdouts.three_way_split: holdouts_sql.THREE_WAY_SPLIT_SQL,
    holdouts.split_audit: holdouts_sql.SPLIT_AUDIT_SQL,
    holdouts.exploration_report: holdouts_sql.EXPLORATION_REPORT_SQL,
    fitting.plain_effects: fitting_sql.PLAIN_EFFECTS_SQL,
    fitting.regularised_effects: fitting_sql.REGULARISED_EFFECTS_SQL,
    fitting.baseline_predictions: fitting_sql.BASELINE_PREDICTIONS_SQL,
    fitting.baseline_errors: fitting_sql.BASELINE_ERRORS_SQL,
    fitting.out_of_range_counts: fitting_sql.OUT_OF_RANGE_COUNTS_SQL,
    fitting.final_model: fitting_sql.FINAL_MODEL_SQL,
    fitting.final_model_as_written: fitting_sql.FINAL_MODEL_AS_WRITTEN_SQL,
    fitting.incremental_model_refresh: fitting_sql.INCREMENTAL_MODEL_REFRESH_SQL,
    fitting.backfit_rounds: fitting_sql.BACKFIT_ROUNDS_SQL,
    tuning.model_leaderboard: tuning_sql.MODEL_LEADERBOARD_SQL,
    tuning.sweep_full: tuning_sql.SWEEP_FULL_SQL,
    tuning.sweep_movie_user: tuning_sql.SWEEP_MOVIE_USER_SQL,
    tuning.sweep_movie_user_year: tuning_sql.SWEEP_MOVIE_USER_YEAR_SQL,
    tuning.cross_validated_lambda: tuning_sql.CROSS_VALIDATED_LAMBDA_SQL,
    tuning.per_effect_lambda_grid: tuning_sql.PER_EFFECT_LAMBDA_GRID_SQL,
    tuning.effect_ablation: tuning_sql.EFFECT_ABLATION_SQL,
    tuning.learning_curve: tuning_sql.LEARNING_CURVE_SQL,
    tuning.time_varying_effects: tuning_sql.TIME_VARYING_EFFECTS_SQL,
    end_to_end.tune_and_refit: end_to_end_sql.TUNE_AND_REFIT_SQL,
    evaluation.evaluate_stored_models: evaluation_sql.EVALUATE_STORED_MODELS_SQL,
    evaluation.error_by_segment: evaluation_sql.ERROR_BY_SEGMENT_SQL,
    evaluation.error_by_support: evaluation_sql.ERROR_BY_SUPPORT_SQL,
    evaluation.largest_errors: evaluation_sql.LARGEST_ERRORS_SQL,
    evaluation.prediction_calibration: evaluation_sql.PREDICTION_CALIBRATION_SQL,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY_SQL,
    evaluation.cold_start_evaluation: evaluation_sql.COLD_START_EVALUATION_SQL,
    evaluation.yearly_backtest: evaluation_sql.YEARLY_BACKTEST_SQL,
    evaluation.point_in_time_predictions: evaluation_sql.POINT_IN_TIME_PREDICTIONS_SQL,
    evaluation.rerating_noise: evaluation_sql.RERATING_NOISE_SQL,
    evaluation.unusual_rating_days: evaluation_sql.UNUSUAL_RATING_DAYS_SQL,
    serving.score_requested_pairs: serving_sql.SCORE_REQUESTED_PAIRS_SQL,
    serving.predict_unrated_pairs: serving_sql.PREDICT_UNRATED_PAIRS_SQL,
    serving.recommend_unrated_movies: serving_sql.RECOMMEND_UNRATED_MOVIES_SQL,
    serving.recommendation_exposure: serving_sql.RECOMMENDATION_EXPOSURE_SQL,
    serving.recommendation_hit_rate: serving_sql.RECOMMENDATION_HIT_RATE_SQL,
    serving.best_and_worst_movies: serving_sql.BEST_AND_WORST_MOVIES_SQL,
    serving.top_movies_per_genre: serving_sql.TOP_MOVIES_PER_GENRE_SQL,
    serving.harsh_and_lenient_users: serving_sql.HARSH_AND_LENIENT_USERS_SQL,
    uncertainty.calibrated_predictions: uncertainty_sql.CALIBRATED_PREDICTIONS_SQL,
    uncertainty.rating_distributions: uncertainty_sql.RATING_DISTRIBUTIONS_SQL,
    releasing.gated_model_release: releasing_sql.GATED_MODEL_RELEASE_SQL,
    warehouse.bucketed_split_tables: warehouse_sql.BUCKETED_SPLIT_TABLES_SQL,
    screening.duplicate_catalogue_entries: screening_sql.DUPLICATE_CATALOGUE_ENTRIES_SQL,
    feed.stream_daily_profile: feed_sql.STREAM_DAILY_PROFILE_SQL,
    feed.stream_movie_effects: feed_sql.STREAM_MOVIE_EFFECTS_SQL,
    feed.stream_user_effects: feed_sql.STREAM_USER_EFFECTS_SQL,
    feed.stream_error_monitor: feed_sql.STREAM_ERROR_MONITOR_SQL,
    feed.stream_request_outcomes: feed_sql.STREAM_REQUEST_OUTCOMES_SQL,
}

"""DataFrame operators of the recommendation workflow."""

from dinerank.operators.catalog import (
    catalog_summary,
    filter_by_category,
    filter_by_region,
    group_by_initial,
    item_dictionary,
    regional_restaurants,
)
from dinerank.operators.circles import friend_communities
from dinerank.operators.dated import active_raters, daily_raters, rating_as_of, rating_bursts, raters_in_periods
from dinerank.operators.fold_in import fold_in_users
from dinerank.operators.history import catalogue_history
from dinerank.operators.nearby import nearby_places
from dinerank.operators.new_places import recommend_new_places
from dinerank.operators.ratings import (
    assign_buckets,
    encode_ids,
    hash_users,
    id_hashes,
    review_buckets,
    split_part,
    split_ratings,
    to_ratings,
    user_history,
)
from dinerank.operators.recommendation import (
    attach_item_names,
    backtest,
    backtest_summary,
    candidate_pairs,
    catalogue_items,
    cohort_keys,
    exclude_seen,
    recommend,
    unseen_candidates,
)
from dinerank.operators.reviews import (
    distinct_reviews,
    enrich_reviews,
    enrich_reviews_wide,
    history_reviews,
    holdout_reviews,
    regional_holdout,
    returning_users,
    user_reviews,
)
from dinerank.operators.scoring import (
    add_mean_ratings,
    compare_errors,
    dot,
    factor_tables,
    factors_long,
    join_predictions,
    rmse,
    score_pairs,
    top_n,
)
from dinerank.operators.model import fit_als
from dinerank.operators.similarity import similar_restaurants
from dinerank.operators.tuning import (
    Trial,
    best_trial,
    evaluate_best,
    grid,
    grid_search,
    has_scorable,
    ratings_fingerprint,
    resume_grid_search,
    stored_fit,
)
from dinerank.operators.upserts import (
    invalid_business_lines,
    latest_feed_reviews,
    merge_review_feed,
    refresh_catalogue,
)

__all__ = [name for name in dir() if not name.startswith("_")]

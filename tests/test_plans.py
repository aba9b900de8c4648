"""Plan shapes: no pairwise joins, no Python in batch plans, pruned scans, pre-aggregation."""

import contextlib
import io

import pytest

from tributary.plans import graphs, health, lines, posts, shop


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BATCH = {
    **{n: getattr(shop, n) for n in ["table_row_counts", "distinct_products_per_day", "sales_per_day",
                                      "average_revenue", "all_pairs_revenue", "sales_with_products",
                                      "revenue_per_day", "sales_without_product", "sales_per_seller",
                                      "approx_distinct_products_per_day", "seller_daily_target_attainment",
                                      "late_sales_report"]},
    **{n: getattr(graphs, n) for n in ["parse_link_lines", "titled_vertices", "link_in_degree_top",
                                        "in_degrees", "vertices_aged_28", "descending_edges",
                                        "relation_triplets", "link_sentences", "relation_out_degrees"]},
    **{n: getattr(health, n) for n in ["heart_features", "heart_records_quarantine", "mean_cholesterol_by_age",
                                        "positive_heart_count", "heart_train_test_split",
                                        "assign_to_fixed_centres", "cluster_sizes",
                                        "fixed_centre_cluster_metrics", "cluster_coordinates",
                                        "cluster_positive_rate", "rule_classification_metrics",
                                        "rule_curve_metrics", "rule_log_loss_metrics"]},
    **{n: getattr(posts, n) for n in ["flatten_posts", "post_hashtags", "tracked_posts", "hashtag_posts",
                                       "urgent_text_filter", "annotation_domains", "dedup_post_text",
                                       "urgent_posts_global_dedup", "urgent_posts_per_location",
                                       "approx_distinct_users_per_window", "hashtag_window_counts"]},
    **{n: getattr(lines, n) for n in ["split_tokens", "split_tokens_trimmed", "token_frequencies",
                                       "approx_top_words"]},
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_pairwise_join_and_no_python(spark, small_dir, name):
    text = plan_text(BATCH[name](spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, (name, bad)


def test_sales_are_aggregated_before_meeting_products(spark, small_dir):
    text = plan_text(shop.average_revenue(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint,num_pieces_sold:int>" in text
    assert "ReadSchema: struct<product_id:bigint,price:double>" in text
    join_at = text.index("Join")
    assert "partial_sum" in text[join_at:] or "partial_count" in text[join_at:]


def test_post_filters_prune_columns(spark, small_dir):
    text = plan_text(posts.tracked_posts(spark, small_dir))
    assert "ReadSchema: struct<post_id:bigint,received_at:timestamp,text:string>" in text
    text = plan_text(posts.urgent_text_filter(spark, small_dir))
    assert "StringContains(text,urgent)" in text

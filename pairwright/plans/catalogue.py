"""Registry of all jobs, keyed by name."""

from pairwright.plans import (
    batch_scoring,
    classical_models,
    discovery,
    embeddings,
    encoding,
    exploration,
    feature_analysis,
    features,
    ingestion,
    neural_models,
    run_metrics,
    splitting,
    streams,
    text,
    training_runs,
)

JOBS = {
    job.__name__: job
    for job in (
        ingestion.ingest_pair_files,
        ingestion.ingest_csv_folder,
        ingestion.import_pairs_csv,
        ingestion.load_csv_file,
        ingestion.salvage_csv_file,
        ingestion.pairs_csv_round_trip,
        ingestion.coerce_feature_sheet,
        exploration.explore_pairs,
        exploration.pair_table_profile,
        exploration.approx_distinct_counts,
        exploration.first_pairs,
        exploration.top_questions,
        exploration.repeat_histogram,
        exploration.length_histogram,
        exploration.word_frequency,
        exploration.top_words_compared,
        exploration.majority_label,
        exploration.common_words_density,
        text.normalise_text,
        text.preprocess_pairs,
        text.stem_vocabulary,
        text.term_idf,
        text.strip_page_html,
        text.token_windows,
        text.pair_token_windows,
        text.mask_tokens,
        features.extract_pair_features,
        features.question_frequency_features,
        features.raw_text_features,
        features.token_overlap_features,
        features.fuzzy_features,
        features.sequence_features,
        features.longest_shared_passages,
        features.question_word_features,
        features.idf_weighted_vectors,
        features.build_final_features,
        features.build_embedding_store,
        features.build_feature_store,
        features.bucketed_final_features,
        features.refresh_feature_store,
        features.standard_scale_store,
        feature_analysis.feature_class_means,
        feature_analysis.feature_quantiles,
        feature_analysis.approx_feature_quantiles,
        feature_analysis.feature_density,
        feature_analysis.feature_histogram_kl,
        feature_analysis.rank_features_kl,
        feature_analysis.top_feature_correlation,
        feature_analysis.minmax_scale_features,
        feature_analysis.pair_feature_map,
        feature_analysis.analyse_saved_features,
        feature_analysis.analyse_feature_table,
        embeddings.pair_cosine,
        embeddings.evaluate_cosine_classifier,
        embeddings.contrastive_loss,
        embeddings.compose_pair_vectors,
        embeddings.pool_token_states,
        embeddings.unit_embeddings,
        embeddings.embedding_pca,
        embeddings.cluster_questions,
        embeddings.question_map,
        embeddings.tsne_labelled_questions,
        discovery.nearest_questions,
        discovery.approx_nearest_questions,
        discovery.build_question_index,
        discovery.update_question_index,
        discovery.search_saved_index,
        discovery.match_new_questions,
        discovery.approx_similar_questions,
        discovery.candidate_pairs,
        discovery.discover_duplicates,
        discovery.duplicate_groups,
        splitting.load_shuffled_pairs,
        splitting.split_random,
        splitting.split_stratified,
        splitting.split_balance,
        splitting.approx_stable_split,
        classical_models.random_baseline,
        classical_models.logistic_regression,
        classical_models.gaussian_naive_bayes,
        classical_models.random_forest,
        classical_models.boosted_trees,
        classical_models.second_order_boosting,
        classical_models.linear_svm,
        classical_models.kernel_svm,
        classical_models.train_from_feature_sheet,
        classical_models.elastic_net_search,
        classical_models.random_forest_search,
        classical_models.boosted_trees_search,
        classical_models.compare_models_on_final_features,
        classical_models.compare_models_on_embedding_store,
        classical_models.train_on_store,
        classical_models.report_saved_models,
        classical_models.train_on_final_features,
        batch_scoring.train_pair_scorer,
        batch_scoring.score_delivered_pairs,
        neural_models.train_recurrent_head,
        neural_models.train_siamese_head,
        neural_models.train_contrastive_projection,
        encoding.encode_questions,
        encoding.encode_pairs,
        training_runs.decode_logits,
        training_runs.confusion_matrix,
        training_runs.classification_report,
        training_runs.loss_curves,
        training_runs.approx_roc_auc,
        training_runs.evaluate_checkpoints,
        training_runs.best_checkpoints,
        training_runs.model_leaderboard,
        training_runs.platt_calibration,
        streams.stream_request_features,
        streams.stream_classify_requests,
        streams.stream_daily_verdicts,
        streams.stream_confusion_counts,
        streams.stream_merge_deliveries,
        run_metrics.log_preprocessing,
        run_metrics.log_ingestion,
        run_metrics.log_evaluation,
        run_metrics.log_run_metrics,
        run_metrics.compact_run_metrics,
    )
}

"""Declared schemas of the input tables. Timestamps are read without time zone conversion."""

_SCORE_FIELDS = """
    user_id string, credit_score int, payment_discipline_score int, financial_stability_score int,
    asset_verification_score int, digital_trust_score int, financial_awareness_score int,
    segment string, data_completeness double"""

# The six datasets that a lender uploads. The first column of each is its primary key.
UPLOAD_SCHEMAS = {
    "user_profiles": """
        user_id string, name string, age int, gender string, state string, district string,
        language_pref string, occupation string, segment string, monthly_income_range string,
        monthly_income_actual double, education string, aadhaar_linked boolean, pan_linked boolean,
        bank_account_vintage_months int, address_stability_years double, shg_member boolean,
        gig_platform string, has_smartphone boolean, primary_device_os string, savings_ratio double,
        bill_payment_timeliness double, income_cv double, nighttime_txn_ratio double,
        default_flag boolean, default_probability double""",
    "upi_transactions": """
        txn_id string, user_id string, amount double, merchant_name string, merchant_category string,
        txn_type string, timestamp timestamp_ntz, is_p2p boolean""",
    "bill_payments": """
        bill_id string, user_id string, bill_type string, bill_amount double, due_date date,
        payment_date date, payment_mode string, days_before_after_due double, is_on_time boolean,
        month int, year int""",
    "land_records": """
        record_id string, user_id string, property_type string, ownership_status string,
        estimated_value_inr double, location_district string, registration_year double,
        area_sqft_or_acres double, encumbrance_flag boolean""",
    "device_logs": """
        log_id string, user_id string, timestamp string, device_id string, device_change_flag boolean,
        location_lat double, location_lon double, session_duration_seconds int, platform_section string""",
    "literacy_engagement": """
        engagement_id string, user_id string, module_id string, topic_category string, quiz_score int,
        completion_flag boolean, time_spent_seconds int, attempts int, difficulty_level int,
        session_timestamp timestamp_ntz, language_used string""",
}
UPLOADS = tuple(UPLOAD_SCHEMAS)

SCHEMAS = {
    **UPLOAD_SCHEMAS,
    "lesson_modules": """
        module_id string, title string, topic string, difficulty int, score_component string,
        chunks array<struct<text: string, embedding: array<float>>>,
        quiz array<struct<question: string, options: array<string>, answer: int>>""",
    "quiz_sheets": """
        sheet_id bigint, user_id string, module_id string, answers array<int>, time_spent_seconds int,
        submitted_at timestamp_ntz, language_used string""",
    "utterances": """
        utterance_id bigint, user_id string, received_at timestamp_ntz, text string, language_code string,
        english_text string, literacy_level string, embedding array<float>""",
    "issued_scores": f"{_SCORE_FIELDS}, score_timestamp timestamp_ntz",
    "score_changes": f"""
        {_SCORE_FIELDS}, change_type string, commit_version bigint, commit_timestamp timestamp_ntz""",
    "model_predictions": """
        user_id string, experiment string, model_name string, model_version int, probability double""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

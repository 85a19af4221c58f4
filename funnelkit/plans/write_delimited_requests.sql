-- Request rows as unquoted comma-joined lines, null printed as null.
-- DuckDB dialect over views named after the tables; lists are 1-based.
SELECT concat_ws(',', coalesce(CAST(log_id AS VARCHAR), 'null'), coalesce(CAST(batch_id AS VARCHAR), 'null'), coalesce(CAST(refer_log_id AS VARCHAR), 'null'), coalesce(CAST(ad_source_id AS VARCHAR), 'null'), coalesce(CAST(match_order AS VARCHAR), 'null'), coalesce(CAST(app_id AS VARCHAR), 'null'), coalesce(CAST(source_product_id AS VARCHAR), 'null'), coalesce(CAST(source_app_id AS VARCHAR), 'null'), coalesce(CAST(creative_click_url AS VARCHAR), 'null'), coalesce(CAST(campaign_id AS VARCHAR), 'null'), coalesce(CAST(strategy_id AS VARCHAR), 'null'), coalesce(CAST(creative_id AS VARCHAR), 'null'), coalesce(CAST(media_id AS VARCHAR), 'null'), coalesce(CAST(ad_pos_id AS VARCHAR), 'null'), coalesce(CAST(strategy_price AS VARCHAR), 'null'), coalesce(CAST(deal_price AS VARCHAR), 'null'), coalesce(CAST(pay_price AS VARCHAR), 'null'), coalesce(CAST(encode_adsource AS VARCHAR), 'null'), coalesce(CAST(decode_adsource AS VARCHAR), 'null'), coalesce(CAST(log_type AS VARCHAR), 'null'), coalesce(CAST(match_type AS VARCHAR), 'null'), coalesce(CAST(is_matched AS VARCHAR), 'null'), coalesce(CAST(is_impression AS VARCHAR), 'null'), coalesce(CAST(is_click AS VARCHAR), 'null'), coalesce(CAST(action_type AS VARCHAR), 'null'), coalesce(CAST(is_home AS VARCHAR), 'null'), coalesce(CAST(is_download AS VARCHAR), 'null'), coalesce(CAST(is_install AS VARCHAR), 'null'), coalesce(CAST(log_ts AS VARCHAR), 'null'), coalesce(CAST(log_date AS VARCHAR), 'null'), coalesce(CAST(log_time AS VARCHAR), 'null'), coalesce(CAST(user_ip AS VARCHAR), 'null'), coalesce(CAST(country AS VARCHAR), 'null'), coalesce(CAST(province AS VARCHAR), 'null'), coalesce(CAST(city AS VARCHAR), 'null'), coalesce(CAST(user_id AS VARCHAR), 'null'), coalesce(CAST(user_phone AS VARCHAR), 'null'), coalesce(CAST(user_agent AS VARCHAR), 'null'), coalesce(CAST(user_os AS VARCHAR), 'null'), coalesce(CAST(user_device_brand AS VARCHAR), 'null'), coalesce(CAST(user_device_model AS VARCHAR), 'null'), coalesce(CAST(user_language AS VARCHAR), 'null'), coalesce(CAST(user_display_size AS VARCHAR), 'null'), coalesce(CAST(user_network AS VARCHAR), 'null'), coalesce(CAST(device_apps AS VARCHAR), 'null'), coalesce(CAST(search_keywords AS VARCHAR), 'null'), coalesce(CAST(cheat_type AS VARCHAR), 'null')) AS line
FROM ad_requests

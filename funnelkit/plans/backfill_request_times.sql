-- Every request row with log_date and log_time reset from log_ts.
-- DuckDB dialect over views named after the tables; report time zone UTC+8.
SELECT log_id, batch_id, refer_log_id, ad_source_id, match_order, app_id, source_product_id, source_app_id,
       creative_click_url, campaign_id, strategy_id, creative_id, media_id, ad_pos_id, strategy_price,
       deal_price, pay_price, encode_adsource, decode_adsource, log_type, match_type, is_matched, is_impression,
       is_click, action_type, is_home, is_download, is_install, log_ts, strftime((epoch_ms(log_ts) + INTERVAL 8
       HOUR), '%Y-%m-%d') AS log_date, strftime((epoch_ms(log_ts) + INTERVAL 8 HOUR), '%H:%M:%S') AS log_time,
       user_ip, country, province, city, user_id, user_phone, user_agent, user_os, user_device_brand,
       user_device_model, user_language, user_display_size, user_network, device_apps, search_keywords,
       cheat_type
FROM ad_requests

-- Reference result of the raw_text_marker_replace job (DuckDB dialect).
select file_name, polled_at at time zone 'UTC' as polled_at, replace(body, 'item_', '') as body from match_listings

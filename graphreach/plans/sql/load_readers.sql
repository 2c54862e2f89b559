-- Reader rows that fit the declared text widths.
SELECT * FROM readers WHERE (length(user_id) <= 35 OR user_id IS NULL) AND (length(user_model) <= 20 OR user_model IS NULL) AND (length(user_brand) <= 10 OR user_brand IS NULL) AND (length(user_country) <= 10 OR user_country IS NULL) AND (length(user_maxmind_country_iso_code) <= 10 OR user_maxmind_country_iso_code IS NULL) AND (length(user_maxmind_state_iso_code) <= 10 OR user_maxmind_state_iso_code IS NULL) AND (length(user_maxmind_city) <= 20 OR user_maxmind_city IS NULL)

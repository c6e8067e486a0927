-- Model rows of one state without state and time zone.
SELECT * EXCLUDE (state, timezone) FROM model_features WHERE state = 'CA'

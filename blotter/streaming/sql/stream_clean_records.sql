SELECT DISTINCT arrival_seq, batch_id, {{_cleaned_columns}} FROM ({{_cleaned_deliveries}}) WHERE uniqueid IS NOT NULL

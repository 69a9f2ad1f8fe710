-- Given the same answers, the live downloader takes the same snapshots.
{{fetch_raw_snapshot}}

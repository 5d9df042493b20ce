-- Light-prepared asset export: smallest asset id per clean (title, writers).
WITH {{_scored}}
SELECT asset_id, title, writers FROM ast

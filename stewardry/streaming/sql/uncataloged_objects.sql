-- The objects that are announced, without the listing that happens to show each one first.
-- uses: stream_catalog_upsert
SELECT bucket_name, object_key, qualified_name FROM stream_catalog_upsert WHERE action = 'created'

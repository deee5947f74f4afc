-- The latest listing of every CSV object.
SELECT *, 'default/s3/s3-main/' || bucket_name || '/' || object_key AS path
FROM object_listings
WHERE ends_with(object_key, '.csv')
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, listing_id DESC) = 1

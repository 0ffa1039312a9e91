-- Token polygons in pixels, truncated toward zero.
WITH
--@ ocr
done AS (SELECT 1)
SELECT image_id, page, t.token_pos AS token_pos,
       list_transform(coalesce(t.vertices, []), lambda v: {'x': CAST(trunc(v.x * width) AS INT),
                                                           'y': CAST(trunc(v.y * height) AS INT)}) AS vertices
FROM page_tokens

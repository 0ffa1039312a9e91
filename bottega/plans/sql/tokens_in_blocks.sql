-- (block, token) pairs whose token span lies inside the block span, per page.
WITH
--@ ocr
done AS (SELECT 1)
SELECT image_id, page, block_id, token_pos, pos FROM membership

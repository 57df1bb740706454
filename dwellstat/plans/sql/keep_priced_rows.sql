-- Raw listings whose price text names million or billion, compared case-sensitively.
SELECT *
FROM listings
WHERE contains(price_per_m2, 'triệu') OR contains(price_per_m2, 'tỷ')

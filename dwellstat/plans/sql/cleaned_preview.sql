-- The first ten cleaned listings by price and area descending, then address and the rest ascending.
SELECT *
FROM cleaned
ORDER BY price_per_m2 DESC NULLS LAST, area DESC NULLS LAST, address ASC NULLS LAST,
         date ASC NULLS LAST, district ASC NULLS LAST, ward ASC NULLS LAST, house_type ASC NULLS LAST,
         legal_status ASC NULLS LAST, floors ASC NULLS LAST, bedrooms ASC NULLS LAST,
         length ASC NULLS LAST, width ASC NULLS LAST
LIMIT 10

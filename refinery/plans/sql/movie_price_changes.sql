-- Price changes per id over distinct (load time, price) pairs.
WITH pairs AS (
  SELECT DISTINCT movies.Id AS Id, ingesttime, movies.Price AS Price
  FROM movie_bronze WHERE movies.Id IS NOT NULL AND movies.Price IS NOT NULL
), linked AS (
  SELECT Id, ingesttime, Price,
         lag(Price) OVER (PARTITION BY Id ORDER BY ingesttime, Price) AS old_price
  FROM pairs
)
SELECT Id, ingesttime AS changed_at, old_price, Price AS new_price
FROM linked WHERE old_price IS NOT NULL AND old_price <> Price

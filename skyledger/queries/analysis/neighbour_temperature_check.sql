SELECT own.city, own.day, own.max_temp::DOUBLE AS max_temp, count(*) AS neighbours,
       median(other.max_temp::DECIMAL(19, 7))::DOUBLE AS neighbour_median,
       (own.max_temp - median(other.max_temp::DECIMAL(19, 7)))::DOUBLE AS deviation
FROM newest_days own
JOIN neighbour_pairs USING (city)
JOIN newest_days other ON other.city = neighbour AND other.day = own.day
WHERE own.max_temp IS NOT NULL AND other.max_temp IS NOT NULL
GROUP BY own.city, own.day, own.max_temp

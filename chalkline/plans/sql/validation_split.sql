-- uses: time_split
SELECT * REPLACE (if(time_index < count(*) OVER () * 4 // 5, 'fit', 'validation') AS split)
FROM time_split t
WHERE t.split = 'fit'

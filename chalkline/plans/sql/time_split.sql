-- uses: chronological_index
SELECT *, if(time_index < count(*) OVER () * 4 // 5, 'fit', 'test') AS split
FROM chronological_index

-- uses: dated_passages
SELECT DISTINCT day, road_id, car FROM dated_passages WHERE car IS NOT NULL AND road_id IS NOT NULL

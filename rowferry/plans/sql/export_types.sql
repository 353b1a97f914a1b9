SELECT film_id, to_base64(thumbnail) AS thumbnail, special_features,
       CAST(chapter_secs AS VARCHAR[]) AS chapter_secs, fulltext
FROM films

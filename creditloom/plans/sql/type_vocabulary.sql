-- uses: split_vocabularies
SELECT * EXCLUDE (split) FROM split_vocabularies WHERE split = 'train'

-- uses: enquiry_profile
SELECT * EXCLUDE (split, enquiry_types) FROM enquiry_profile WHERE split = 'train'

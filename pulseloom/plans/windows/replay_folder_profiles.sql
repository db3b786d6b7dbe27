SELECT * FROM folder_profiles
